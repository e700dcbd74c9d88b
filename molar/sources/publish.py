"""Publishing tables so that readers never see a half-written refresh.

Each refresh writes every table into its own version folder
``<root>/<table>/<run_id>/`` with Spark's normal commit protocol (a folder is
complete once its ``_SUCCESS`` marker exists).  Only when every table of the
refresh is complete is one small commit file written under
``<root>/_commits/``; readers resolve tables through the newest commit.  A job
stopped at any point therefore leaves the previous refresh visible, and
running it again with the same ``run_id`` resumes: complete version folders
are kept, the rest is written again.

A table may consist of several folders, so that a delivery that only adds rows
writes those alone.  Old versions stay readable for audit;
:mod:`molar.sources.versions` removes them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    fs, final = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit {path}")


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _listed(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else paths


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class Refresh:
    """One atomic refresh of a set of tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.tables: dict[str, str | list[str]] = {}

    def version_path(self, name: str) -> tuple[str, bool]:
        """This run's folder for ``name`` and whether it is already complete.

        A stopped attempt's partial folder is left alone; the next attempt
        takes the next free ``<run_id>.<k>`` folder.
        """
        k = 0
        while True:
            path = f"{self.root}/{name}/{self.run_id}" + (f".{k}" if k else "")
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path, True
            if not path_exists(self.spark, path):
                return path, False
            k += 1

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as this refresh's version of ``name`` (kept if already complete) and read it back."""
        path, done = self.version_path(name)
        if not done:
            if partition_by:  # rows of one folder together, so that not every task writes a file to each
                df = df.hint("rebalance", *partition_by)
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        self.tables[name] = path
        return self.spark.read.parquet(path)

    def write_many(self, frames: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """Write independent tables as concurrent Spark jobs; returns them read back.

        Spark schedules jobs submitted from several driver threads side by
        side, so small tables do not wait for each other.
        """
        from concurrent.futures import ThreadPoolExecutor
        parts = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(frames)))) as pool:
            futures = {name: pool.submit(self.write, name, df, parts.get(name)) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def paths(self, name: str) -> list[str]:
        """Folders of a table of this refresh."""
        return _listed(self.tables[name])

    def extend(self, earlier: dict[str, list[str]]) -> None:
        """Publish the tables written here as additions to ``earlier`` folders, and all other earlier tables as they are."""
        for name, paths in earlier.items():
            self.tables[name] = [*paths, *_listed(self.tables.get(name, []))]

    def commit(self, **notes) -> str:
        """Make every table written so far visible at once; ``notes`` are kept in the commit file."""
        seq = f"{time.time_ns():020d}"
        path = f"{self.root}/{COMMITS}/{seq}-{self.run_id}.json"
        _write_text_atomically(self.spark, path, json.dumps({**notes, "run_id": self.run_id, "tables": self.tables}))
        return path


def commits(spark: SparkSession, root: str, newest: int | None = None) -> dict[str, dict]:
    """Path and content of the commit files under ``root``, oldest first, or only of the ``newest`` ones."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        return {}
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".json"))
    found = {}
    for name in names[-newest:] if newest else names:
        path = f"{root.rstrip('/')}/{COMMITS}/{name}"
        found[path] = json.loads(spark.read.option("wholetext", True).text(path).first()[0])
        found[path]["tables"] = {t: _listed(paths) for t, paths in found[path]["tables"].items()}
    return found


def latest_commit(spark: SparkSession, root: str) -> dict | None:
    return next(iter(commits(spark, root, newest=1).values()), None)


def published_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Folders of every table as last published under ``root``; empty before the first commit."""
    return (latest_commit(spark, root) or {"tables": {}})["tables"]


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current published version of table ``name``."""
    paths = published_paths(spark, root)
    if name not in paths:
        raise FileNotFoundError(f"no published table {name!r} under {root}")
    return spark.read.parquet(*paths[name])
