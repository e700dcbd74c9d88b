"""Document likelihoods on made-up texts with many rare words."""
from collections import Counter

import numpy as np
import pytest

from molar.llm import language_model


def test_learned_and_new_texts_beat_frequencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP", 4000)  # several groups train side by side
    monkeypatch.setattr(language_model, "SAMPLE", 120)
    rng = np.random.default_rng(4)
    # Words of one of two kinds, and a word that occurs once or twice.
    texts = [" ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 30, 40)) + f" own{i if i % 2 else i // 4}" for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None)], "doc_id long, text string")
    got = language_model.score_documents(docs, docs.where("doc_id < 250")).toPandas().set_index("doc_id").sort_index()
    counts = Counter(w for t in texts[:250] for w in [*t.split(), "end"])
    floor = counts.total() + 0.5 * (len(counts) + 1)
    for i, text in enumerate([*texts, ""]):
        words = [*text.split(), "end"]
        assert got.n_known[i] == sum(w in counts for w in words)
        assert got.base_score[i] == pytest.approx(sum(np.log10((counts[w] + 0.5) / floor) for w in words))
    for some in (got.loc[:249], got.loc[250:299]):
        assert some.score.mean() > some.base_score.mean() + 3
    assert np.isfinite(got.score).all() and got.score.max() < 0


def test_every_document_trains_the_network(spark):
    text = " ".join(f"w{i % 7}" for i in range(60))  # equal texts, so that their order does not matter
    docs = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    table = language_model.build_table(language_model.count_tokens(docs))
    coded = [language_model.codes_of(language_model.tokens(text), table)] * 40
    start = language_model.begin(coded)
    got, whole = language_model.train_on_all(start, docs, table), language_model.train(start, coded, 1, language_model.RATE)
    assert all(np.allclose(a, b, atol=1e-4) for a, b in zip(got, whole))
    assert not np.allclose(got.inputs, start.inputs, atol=1e-4)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "new words"), (2, None)], "doc_id long, text string")
    got = language_model.score_documents(docs, docs.limit(0)).toPandas()
    assert got.train_tokens.eq(0).all() and np.isfinite(got.score).all() and got.n_known.eq(0).all()
    assert language_model.score_documents(docs.limit(0), docs).collect() == []
