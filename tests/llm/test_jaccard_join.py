"""The similarity join against a comparison of all pairs, on small invented texts."""
import random

import numpy as np
import pyarrow as pa
import pytest

from molar.llm import jaccard_join


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = {i: i for i in range(len(rows))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)] = min(doc_id, first.get(find(i), doc_id))
    return sorted((doc_id, len(sets[i]), first[find(i)]) for i, (doc_id, _) in enumerate(rows))


def near_copies(seed, families=12, copies=9):
    """Invented word sequences with random words replaced, so that similarities straddle the threshold."""
    rng = random.Random(seed)
    word = lambda: "w" + str(rng.randrange(400))
    rows = []
    for _ in range(families):
        base = [word() for _ in range(rng.randrange(3, 160))]
        for _ in range(copies):
            edited = [word() if rng.random() < 0.015 else w for w in base]
            rows.append((len(rows) + 5, " ".join(edited)))
    return rows


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_classes_match_brute_force(spark, size, percent):
    rows = near_copies(size) + [(1, None), (2, ""), (3, " \n "), (4, "One"), (900, "one"), (901, "one two"), (4, "One")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", jaccard_join.F.lit("x"))
    got = sorted(map(tuple, jaccard_join.similarity_classes(docs, size, percent).collect()))
    assert got == brute_force(rows, size, percent)


@pytest.mark.parametrize("levels", [0, 2])
def test_regions_that_are_split_lose_no_link(spark, monkeypatch, levels):
    monkeypatch.setattr(jaccard_join, "REGION", 6)
    monkeypatch.setattr(jaccard_join, "LEVELS", levels)
    rows = near_copies(7, families=4, copies=40)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.similarity_classes(docs, 4, 85).collect()))
    assert got == brute_force(rows, 4, 85)


def test_regions_of_long_texts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "REGION", 60)
    monkeypatch.setattr(jaccard_join, "LENGTH", 20)  # few enough documents, but too many shingles for one task
    monkeypatch.setattr(jaccard_join, "LEVELS", 1)
    rows = near_copies(3, families=3, copies=30)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard_join.similarity_classes(docs, 4, 85).collect()))
    assert got == brute_force(rows, 4, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.similarity_classes(docs).collect() == []


def test_linked_finds_chains():
    sets = pa.array([list(range(20)), list(range(1, 21)), list(range(2, 22)), [99]])
    assert jaccard_join.linked(sets, 90).tolist() == [0, 0, 0, 3]
    assert np.array_equal(jaccard_join.linked(sets, 96), range(4))
