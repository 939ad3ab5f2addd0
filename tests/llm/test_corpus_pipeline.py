"""Stages of the corpus pipeline on small rows. All texts are made up."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string"


def numbered(name: str, n: int = 55) -> list[str]:
    return [f"{name}{i}" for i in range(n)]


def kept(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    return sorted((tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)


def test_texts_that_share_four_fifths_are_near_duplicates(spark):
    first, further = numbered("a"), numbered("b")
    near = [*first[:27], "changed", *first[28:]]  # shares 46 of 56 runs: 0.82
    apart = [*further[:18], "changed", *further[19:36], "changed", *further[37:]]  # 41 of 61: 0.67
    texts = [" ".join(words) for words in (first, near, further, apart)]
    assert [i for i, _ in kept(spark, list(enumerate(texts)))] == [0, 2, 3]


def test_rows_without_id_and_repeated_rows(spark):
    one, two, three = (" ".join(numbered(name)) for name in "abc")
    rows = [(None, one), (None, one), (None, two), (5, two), (6, three), (6, three)]
    assert kept(spark, rows) == [(5, two), (6, three), (None, one)]
