"""Encoding by lexicon and merges against the tokenizers library, and the lexicon against a plain dictionary."""
import os
import random

import numpy as np
import pytest

from molar.llm import bpe, jobs
from molar.llm.lexicon import Lexicon, compile_lexicon

# Made up to hit the rules: contractions, special tokens, letters that change length in lower case, joined marks.
ODD = ["I'll say: it's TSAR'S <|endoftext|>!", "İstanbul Σίσυφος ǅ ﬁ é ½²", "　\t\n \x00_", "한국어 日本語 👩‍👩‍👧", "ab" * 5000,
       "the the the cat cat sat sat", "", None]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(jobs.vocabulary())


def test_lexicon_finds_exactly_its_words(tmp_path):
    random.seed(3)
    words = {bytes(random.choices(b"abc", k=random.randint(1, 7))): tuple(random.choices(range(4), k=random.randint(1, 5)))
             for _ in range(600)}
    path = tmp_path / "lexicon"
    path.write_bytes(compile_lexicon(words))
    asked = [*words, b"", b"d", b"aaaaaaaaa", "ñ".encode()]
    found = Lexicon(str(path)).find(asked)
    assert [None if f is None else tuple(np.frombuffer(f, "<i4")) for f in found] == [words.get(w) for w in asked]


def test_empty_lexicon_and_one_word(tmp_path):
    for words in ({}, {b"word": (7, 8)}):
        path = tmp_path / f"lexicon{len(words)}"
        path.write_bytes(compile_lexicon(words))
        assert [f is not None for f in Lexicon(str(path)).find([b"word", b"wor"])] == [bool(words), False]


def test_words_with_equal_endings_share_states():
    many = {f"{a}{b}ing".encode(): (a, b, 9) for a in range(10) for b in range(10)}
    assert len(compile_lexicon(many)) < 6000


def test_merges_equal_the_library_on_random_text(library):
    random.seed(5)
    exact = bpe.Merges(jobs.vocabulary())
    letters = "aàéßİΣσ's'tdllre.,!12½² \t　é한日😀ŉ_-ǅﬁABC"
    for _ in range(3000):
        text = "".join(random.choices(letters, k=random.randint(0, 30)))
        ids = [i for chunk in text.replace("\n", " ").split(" ") for w in exact.words(chunk) for i in exact.merge(w)]
        assert ids == library.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("words", [0, 2, 1000])
def test_documents_encode_and_decode_as_the_library_does(spark, library, words):
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(ODD + ODD[:1])],
                                 "doc_id long, text string, ids int, word string")
    done = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, jobs.vocabulary(), words), jobs.vocabulary()).collect()}
    assert len(done) == len(ODD) + 1
    for i, text in enumerate(ODD + ODD[:1]):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert done[i].ids == ids and done[i].text == library.decode(ids, skip_special_tokens=False)
    both = bpe.encode(docs, jobs.vocabulary(), words, decoded=True).collect()
    assert {(r.doc_id, r.text) for r in both} == {(r.doc_id, r.text) for r in done.values()}
    assert bpe.encode(docs.limit(0), jobs.vocabulary()).collect() == []


def test_frequent_words_stay_within_the_bound(spark):
    text = " ".join(f"w{'abcdefghij'[i]} " * (i + 2) for i in range(10))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert set(bpe.frequent_words(docs, 3)) <= {"wj", "wi", "wh"} and len(bpe.frequent_words(docs, 100)) == 10


def test_job_digests_whole_documents(spark, data_dir, library):
    import hashlib
    source = os.path.join(data_dir, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = jobs.encode_documents(spark, source).collect()
    assert len(rows) == spark.read.parquet(f"{source}/documents.parquet").count()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
