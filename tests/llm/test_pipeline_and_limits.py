"""The corpus pipeline on odd documents, and operators at their limits."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from shelfwise.llm import language
from shelfwise.llm.words import slices

# All texts below are made up for the tests.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, taken string, toxicity string, is_toxic string, "
          "quality_check string, key string, document string")


def sentence(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    base = sentence(rng, 200)
    near = base.split()
    near[50] = "other"
    texts = [None, "", "too short", base, base, " ".join(near), "again and again " * 40, *(sentence(rng, rng.randint(20, 90)) for _ in range(60))]
    rows = [(k, t, ["xx", "yy", None][k % 3], ["a", "b", None][k % 3], len(t or ""), "t", "x", "i", "q", "k", "d") for k, t in enumerate(texts)]
    rows += [rows[20], rows[20], (None, *rows[21][1:]), (None, *rows[21][1:]), (None, sentence(rng, 50), *rows[22][2:])]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_short_texts_take_little_memory_to_identify():
    rng = random.Random(1)
    texts = [sentence(rng, 2)[:12] for _ in range(10_000)]
    model = language.fit(pa.array(texts[:50] + [t.upper() + "é" for t in texts[:50]]), ["a"] * 50 + ["b"] * 50, epochs=2)
    part = next(slices(pa.array(texts), 1 << 20))
    tracemalloc.start()
    odds = model.probabilities(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    small = next(slices(pa.array(texts[:100])))
    logits = model.logits(language.subword_shares(small)) / model.temperature
    assert np.allclose(odds[:100], language.softmax(logits), atol=1e-5)
