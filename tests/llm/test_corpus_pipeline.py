"""The corpus pipeline's own settings and its first stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerline.llm import mixing


def test_mixture_meets_its_weights_and_leaves_nothing_out():
    mixture = corpus_pipeline.MIXTURE
    tokens = {("short", "en", "a"): 2.0, ("article", "en", "a"): 87.0, ("long", "en", "a"): 11.0}
    taken = mixing.leaf_budgets({leaf: n * mixture.epochs for leaf, n in tokens.items()}, mixture.share * 100, mixture)
    assert all(taken[leaf] >= n for leaf, n in tokens.items())
    assert [taken[leaf] / sum(taken.values()) for leaf in tokens] == pytest.approx([1 / 7, 4 / 7, 2 / 7])


def test_good_documents_without_an_id_stay(spark, tmp_path):
    # Made-up texts: the bad ones are shouted.
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(40)) + "."
    texts = [good() if i % 2 else good().upper().replace(" ", "!! ") for i in range(160)]
    docs = spark.createDataFrame([(i if i < 120 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()
    assert {r.text for r in kept} == set(texts[1::2])
    assert len({r.doc_id for r in kept} - {None}) == 80
