"""Mixing when targets contradict each other, and with columns of any name."""

import numpy as np

from ledgerwatch.llm import mixing


def test_contradicting_targets_keep_the_corpus(spark):
    """Each topic belongs to one language, but for a few words."""
    usual = [("en", 0, 4_000_000), ("en", 1, 1_500_000), ("de", 2, 2_000_000), ("de", 3, 600_000), ("fr", 4, 500_000)]
    rare = [("fr", 0, 400), ("de", 1, 300), ("en", 4, 300)]
    cells = spark.createDataFrame([(s, *c[:2], c[2] // 2) for c in usual + rare for s in "ab"], "source string, lang string, topic int, words long")
    mix = mixing.fit_mix(cells, 5, most_times=8.0)
    rows = mixing.sample_mix(cells, mix, cells["topic"], ["source", "lang", "topic"]).toPandas()
    kept = (rows.words * rows.probability).groupby([rows.lang, rows.topic]).sum()
    share = kept / rows.groupby(["lang", "topic"]).words.sum()
    assert kept.sum() > rows.words.sum() / 10
    assert share.max() / (kept.sum() / rows.words.sum()) <= 8.01
    shares = mix.shares.toPandas()
    assert (shares.groupby("kind").reached.sum() > 0.9).all() and np.abs(shares.target - shares.reached).max() > 0.01
    by_source = shares[shares.kind == "source"]
    assert np.allclose(by_source.target, by_source.reached, atol=0.01)


def test_columns_of_any_name_stay(spark):
    rows = [(n, f"word {n % 7} of {n}", "en", "s", 0.5, True) for n in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, probability double, sampled boolean")
    mixed = mixing.mix_documents(documents, topics=2)
    assert mixed.columns == documents.columns and 0 < mixed.count() <= 60
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in documents.collect()}
