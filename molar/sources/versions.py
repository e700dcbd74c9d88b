"""Tables published together as numbered versions, with the newest kept and older ones removed.

A version is one commit (see :mod:`molar.sources.publish`), so its tables appear together and a reader never mixes two
versions.  Removal first withdraws a version's commit and then deletes the folders that no other version names: a stop in
between leaves unused files, never a version without its files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molar.sources.publish import Refresh, commits, delete


class VersionedTables:
    """The versions under ``root``.

    ``remove_old`` deletes only what this object published itself.  Versions of earlier runs stay for the owner of the
    folder to delete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: dict[str, list[str]] = {}  # commit file -> folders, of versions published here and not yet removed

    def versions(self) -> dict[int, dict[str, list[str]]]:
        """Folders of every table of every version there is."""
        return {c["version"]: c["tables"] for c in commits(self.spark, self.root).values()}

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write all tables and make them visible as the next version; returns its number."""
        version = max(self.versions(), default=0) + 1
        refresh = Refresh(self.spark, self.root)
        refresh.write_many(dict(tables))
        self._made[refresh.commit(version=version)] = [p for name in tables for p in refresh.paths(name)]
        return version

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as published in ``version``, by default the newest."""
        found = self.versions()
        return self.spark.read.parquet(*found[max(found) if version is None else version][name])

    def report(self) -> DataFrame:
        """One row per version and table: its row count and whether the version is the newest."""
        found, out = self.versions(), None
        for version, tables in found.items():
            for name in tables:
                part = self.read(name, version).agg(F.count(F.lit(1)).alias("filas")).select(
                    F.lit(version).alias("version"), F.lit(name).alias("tabla"), "filas",
                    F.lit(version == max(found)).alias("actual"))
                out = part if out is None else out.unionByName(part)
        return out

    def remove_old(self, keep: int = 2) -> list[int]:
        """Remove all but the newest ``keep`` versions; returns the numbers of those removed."""
        if keep < 1:
            raise ValueError("the newest version must stay")
        found = commits(self.spark, self.root)
        old = sorted(found, key=lambda path: found[path]["version"])[:-keep]
        removed = [path for path in old if path in self._made]
        for path in removed:
            delete(self.spark, path)
        used = {p for path, c in found.items() if path not in removed for paths in c["tables"].values() for p in paths}
        for path in [p for p in self._made if p in removed or p not in found]:
            for folder in self._made[path]:
                if folder not in used:
                    delete(self.spark, folder)
            del self._made[path]
        return sorted(found[path]["version"] for path in removed)
