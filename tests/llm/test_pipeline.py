"""The pipeline's stages on documents whose ids are missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int) -> str:
    """Made-up text for these tests."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "cloud", "amber", "table", "window", "green", "paper"]) for _ in range(80))


def left(spark, stage, rows) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return sorted(map(tuple, stage(spark, docs, "").collect()), key=str)


def test_exact_copies_follow_their_own_row(spark):
    kept = [(3, prose(1)), (5, "short and unique"), (None, prose(2)), (None, prose(3)), (7, prose(4) + "  ")]
    gone = [(5, prose(1)), (None, prose(1)), (None, prose(2)), (7, prose(4)), (3, prose(1))]
    assert left(spark, corpus_pipeline.without_exact_copies, kept + gone) == sorted(kept, key=str)


def test_near_copies_follow_their_own_row(spark):
    kept = [(3, prose(1)), (5, "short and unique"), (None, prose(2)), (None, prose(3)), (7, prose(4)), (7, prose(5)), (None, "")]
    gone = [(5, prose(1) + " end"), (None, prose(1) + " close"), (9, prose(4) + " end")]
    assert left(spark, corpus_pipeline.without_near_copies, kept + gone) == sorted(kept, key=str)
    pair = [(None, prose(6)), (None, prose(6) + " end")]
    assert len(left(spark, corpus_pipeline.without_near_copies, pair)) == 1
