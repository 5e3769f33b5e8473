"""Every corpus operator against brute force, a round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import (
    fingerprints, language, licenses, warc,
)

# The documents below are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, size long, component string"


def sentence(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """NULL, empty, blank, one-word, repeated, near-equal and very long texts."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    close = base.split()
    close[60] = "changed"
    return [None, "", " \t\n", "Word", "word", base, base, base.upper(), " ".join(close), "é ß　x 上海 \x85 tail",
            "a b c\na b c\n\nd\na b c", sentence(rng, 30_000), "line one. " * 40, *(sentence(rng, rng.randint(3, 80)) for _ in range(40))]


@pytest.fixture(scope="session")
def docs(spark, texts, tmp_path_factory):
    """The texts as stored documents, with columns whose names operators use too."""
    rows = [(k * 3, t, [None, "xx", "yy"][k % 3], [None, "b", "a"][k % 3], len(t or ""), "w", 5, "c") for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(docs, spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "none")
    docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode())


def by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_language_of_unseen_texts_and_of_texts_without_letters(spark):
    rng = random.Random(2)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["sch", "ung", "ber"]}
    rows = [(k, " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(20)), lang)
            for k in range(300) for lang in [("xx", "yy")[k % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !?", "xx"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    model = language.train_language_model(docs.filter("doc_id < 200"))
    found = by_id(language.predict_language(docs, model))
    assert sum(found[k].language.lang == lang for k, _, lang in rows[200:]) >= 98
    assert {found[k].language.lang for k in (900, 901, 902)} == {"und"}
    assert all(0 <= r.language.score <= 1 for r in found.values())
    assert language.train_language_model(docs.limit(0)) is None
    assert language.predict_language(docs, None).filter("language.lang != 'und'").count() == 0


def test_archives_return_every_page(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", ""), (5, "u", "x"), (6, "u", "x"), (9, "u\nv", long)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    records = warc.read_warc(spark, str(tmp_path / "w"))
    found = {int(r.record_id.rsplit(":", 1)[1]): r for r in records.collect()}
    assert {k: r.record_type for k, r in found.items()} == {k: "revisit" if k in (1, 2) else "response" for k, _, _ in rows}
    for k, _, html in rows:
        data = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[k].payload is None if k in (1, 2) else bytes(found[k].payload) == data
    assert found[1].refers_to == "urn:page:9"
    assert records.filter("record_type = 'revisit'").count() == 2


def test_fingerprints_estimate_generalised_jaccard(docs, texts, no_docs):
    found = by_id(fingerprints.compare_edits(docs))
    order = sorted(((k * 3, t or "") for k, t in enumerate(texts)), reverse=True)
    errors = []
    for (k, text), (_, after) in zip(order, [*order[1:], order[0]]):
        edited = fingerprints.splice(text, after)
        assert found[k].n_chars == len(text)
        assert found[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        pairs = [Counter(zip(w, w[1:])) if len(w) > 1 else Counter(w) for w in ([x.lower() for x in words(t)] for t in (text, edited))]
        if pairs[0]:
            errors.append(found[k].near_edited - (pairs[0] & pairs[1]).total() / (pairs[0] | pairs[1]).total())
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.1
    assert found[5 * 3].fingerprint == found[6 * 3].fingerprint
    assert fingerprints.compare_edits(no_docs).count() == 0


def test_long_texts_without_common_words_do_not_look_alike():
    one, two = (" ".join(f"{x}{k}" for k in range(100_000)) for x in "ab")
    half = " ".join(f"{'a' if k < 50_000 else 'b'}{k}" for k in range(100_000))
    codes = fingerprints.fingerprints(fingerprints.pa.array([one, two, half]))
    near = fingerprints.likeness(codes[[0, 0]], codes[[1, 2]])
    assert near[0] < 0.05 and abs(near[1] - 1 / 3) < 0.2


def test_licence_notices_are_found_by_word_pairs(spark, no_docs):
    rows = [(1, "Text.\nReleased under the MIT license!\nMore text here"), (2, "licensed under the apache license version 2 0"),
            (3, "released from the old house under a tree"), (4, None), (5, "")]
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "MIT"), (2, "Apache-2.0")}
    assert licenses.scan_licenses(no_docs).count() == 0
