"""Text operators on small invented texts, with nulls, empty texts, repeated rows and clashing columns."""
import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from molar.llm import (decontaminate, fingerprints, html_text, jobs, language, language_model, packing,
                       sharding, toxicity)

ODD = [(5, "Alpha beta, gamma delta"), (4, None), (3, ""), (2, "x"), (5, "Alpha beta, gamma delta"), (1, "é ü " * 50)]


@pytest.fixture
def odd(spark):
    """Rows with nulls, repeats and columns named like those the operators use inside."""
    return spark.createDataFrame([(*r, 1, 2) for r in ODD], "doc_id long, text string, range int, token int")


def test_fingerprints_find_common_parts_and_equal_texts(odd):
    a, b = fingerprints.Prefixes("xxhello world"), fingerprints.Prefixes("hello work")
    assert fingerprints.common_extension(a, 2, b, 0) == 9
    assert fingerprints.same_span(a, 2, b, 0, 5) and not fingerprints.same_span(a, 0, b, 0, 5)
    rows = fingerprints.edit_sensitivity(odd).collect()
    assert sorted(r.n_chars for r in rows) == sorted(len(t or "") for _, t in ODD)
    assert len({r.fingerprint for r in rows}) == 4
    assert fingerprints.edit_sensitivity(odd.limit(0)).collect() == []


def test_decontamination_matches_both_ways_and_cuts_the_passage(spark, odd, monkeypatch):
    passage = "one two three four five six seven eight nine ten"
    docs = odd.select("doc_id", "text", "range").union(spark.createDataFrame([(9, f"Intro {' w' * 30}. {passage.upper()}! End", 0)]))
    tests = spark.createDataFrame([(7, passage + " eleven"), (8, "gamma"), (10, None)], "item_id int, text string")
    sent = sorted(map(tuple, decontaminate.contamination(docs, tests).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST", 0)
    assert sorted(map(tuple, decontaminate.contamination(docs, tests).collect())) == sent
    assert {(r[0], r[2], r[3]) for r in sent if r[5]} == {(5, 1, 1), (9, 10, 1)}
    monkeypatch.undo()
    kept = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, tests).collect()}
    assert kept[9].endswith(". ! End") and kept[5] == "Alpha beta,  delta" and kept[4] is None


def test_shards_are_even_and_slots_gapless(spark, odd):
    got = sharding.shuffle_into_shards(odd.union(odd), 5).toPandas()
    assert len(got) == 12 and set(got.groupby("shard").size()) == {2, 3}
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    assert sharding.shuffle_into_shards(odd.limit(0), 5).collect() == []


def test_whole_documents_reach_their_shards(spark, odd, tmp_path, monkeypatch):
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    dealt, deal = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda *a, **k: dealt.append(deal(*a, **k)) or dealt[0])
    rows = jobs.shard_documents(spark, str(tmp_path)).collect()
    key = lambda r: (r[0], r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in dealt[0].collect()), key=key) == sorted(ODD, key=key)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in ODD)


def test_large_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    draws = np.array([sharding.hypergeometric(rng, 10**9, 3 * 10**9, 10**6) for _ in range(400)])
    assert abs(draws.mean() - 250_000) < 120 and 350 < draws.std() < 520


def test_language_follows_the_labelled_text():
    texts = {"aa": ["lorem ipsum dolor sit amet consectetur " * 5], "bb": ["quick brown foxes jump over lazy dogs " * 5]}
    model = language.fit(texts)
    found = language.identify(["ipsum dolor lorem sit", "the lazy dogs jump", None, "12 !?", ""], model)
    assert [name for name, _ in found] == ["aa", "bb", "und", "und", "und"]


def test_language_with_little_text_does_not_win():
    model = language.fit({"aa": ["lorem ipsum dolor sit amet consectetur " * 5], "bb": [], "cc": ["elit"]})
    assert language.identify(["dolor amet ipsum lorem sit"], model)[0][0] == "aa"


def test_languages_of_copies_and_short_texts_are_learned(spark):
    copies = [("lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore "
               f"magna aliqua {word}", f"l{word}") for word in "abcdefgh" for _ in range(1000)]
    model = language.learn(spark.createDataFrame([*copies, ("quick brown foxes", "short"), ("12", "none")], "text string, lang string"))
    assert model.languages == [*(f"l{word}" for word in "abcdefgh"), "short"]
    assert language.identify(["brown foxes"], model)[0][0] == "short"
    # Every first state leads on, so no language is empty.
    assert all(model.table[root:root + 26].min() < 1 << 30 for root in model.roots)


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [row.doc_id for row in corpus_pipeline.identify_language(spark, docs, "").collect()] == [1]


def test_phrases_are_the_longest_that_occur():
    model = language.fit({"aa": ["abcabd"]})
    read = language.symbols("abdabcabdcc", model.letters)
    assert language.parse([read], model).tolist() == [[4.0]]  # abd, abcabd, c, c


def test_toxicity_learns_held_out_texts():
    rng = np.random.default_rng(0)  # made-up texts; "zork" stands for an insult
    plain = [" ".join(f"w{i}" for i in rng.integers(0, 300, 30)) + " calm" for _ in range(300)]
    texts = [t + f" zork{'abcdef'[i % 6]}" if i % 5 == 0 else t for i, t in enumerate(plain)]
    model = toxicity.fit(texts, np.arange(300) % 5 == 0)
    reader = toxicity.Reader(model.stems)
    score = lambda t: 1 / (1 + np.exp(-model.bias - model.weights[list(reader.features(t))].sum()))
    assert score("a zorkxy here") > 0.7 > 0.3 > score("a calm text")


@pytest.mark.parametrize("rule", ["norm", "product"])
def test_packing_keeps_every_capacity(rule):
    rng = np.random.default_rng(2)
    length = rng.integers(1, 100, 600).astype(float)
    demands = np.stack([length, np.ones(600), length ** 2], 1)
    bins = packing.best_fit(demands, np.array([100.0, 6, 9000]), np.array([1, 0.2, 0.2]), rule)
    sums = np.stack([np.bincount(bins, d) for d in demands.T], 1)
    capped = demands[:, 2] > 9000
    assert (sums[np.setdiff1d(np.arange(len(sums)), bins[capped])] <= [100, 6, 9000]).all()


def test_tokens_of_words_are_those_of_the_text(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = packing.WordTokens(path)
    for text in ["Don't stop., .. x.\n\tY é́ 3.5 <|endoftext|>. a", "", " . "]:
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    rows = packing.pack(packing.pieces(odd, path, 8), 8).toPandas()
    assert all((g.sort_values("offset").offset == g.sort_values("offset").length.cumsum() - g.sort_values("offset").length).all()
               and g.length.sum() <= 8 for _, g in rows.groupby("sequence_id"))


def test_packed_sequences_hold_the_tokens(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.pieces(odd, path, 8), 8).toPandas()
    assert (rows.ids.map(len) == 4 * rows.length).all()
    got = sorted((i, b"".join(g.sort_values("start").ids)) for i, g in rows[rows.doc_id != 5].groupby("doc_id"))
    end, tokens = np.array([1], "<u4").tobytes(), packing.WordTokens(path)
    assert got == sorted((i, tokens.encode(t or "") + end) for i, t in ODD if i != 5)


def test_page_text_leaves_out_what_is_not_the_article():
    long = "A sentence of the article that goes on for a while. " * 3
    page = f"<nav><a>Home</a></nav><div>{long}<p>Q &amp; A  {long}</div><div class='comments'>{long}</div><form>Search</form>"
    assert html_text.main_text(page) == f"{long.strip()}\nQ & A {long.strip()}"
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_language_model_beats_frequencies_on_new_texts(spark):
    rng = np.random.default_rng(3)  # made-up word chains: each word is followed by one of two
    def chain():
        word, out = int(rng.integers(40)), []
        for _ in range(60):
            out.append(f"w{word}")
            word = (word * 2 + int(rng.integers(2))) % 40
        return " ".join(out)
    docs = spark.createDataFrame([(i, chain()) for i in range(300)] + [(900, None), (901, "new words")], "doc_id long, text string")
    got = language_model.score_documents(docs, docs.where("doc_id < 250")).toPandas().set_index("doc_id").sort_index()
    assert got.loc[250:299].score.mean() > got.loc[250:299].base_score.mean() + 10
    assert got.loc[900].n_tokens == 1 and got.loc[901].n_known == 1 and np.isfinite(got.score).all()
