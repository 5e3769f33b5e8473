"""Ranked search, source audit and benchmark overlap against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import benchmark_overlap, lexical_search, source_divergence

# The documents and items below are made up for the tests.
COLUMNS = "doc_id long, text string, lang string, source string, words string, rank int, size int, item_id string, key long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["Ka", "lo", "mi", "ter", "sun", "ñu", "x1", "7", "the", "of", "上海", "É", "rare", "b2b", "end"]
    plain = [" ".join(rng.choices(words, [9, 8, 7, 6, 5, 4, 3, 2, 9, 9, 1, 1, 1, 1, 1], k=rng.randint(1, 90))) for _ in range(150)]
    return [None, "", " \n\t", "...", "ka", "KA-LO\x00mi", plain[0], plain[0], plain[0].upper(), " ".join(plain[:60]), *plain]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    rows = [(k * 5, t, [None, "xx", "yy", "xx"][k % 4], [None, "b", "a", "é", "B"][k % 5], "w", 1, 2, "i", 3) for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, COLUMNS).repartition(5, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def item_texts(texts) -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    cut = [" ".join(t.split()[k:k + rng.randint(2, 40)]) for t in texts[10:60] for k in [rng.randint(0, 5)]]
    return [(1, None), (2, ""), (3, "!?"), (4, "nowhere"), (5, "rare"), (6, "ka lo"), *enumerate(cut, 10), (70, cut[0]), (11, cut[5])]


@pytest.fixture(scope="module")
def items(spark, item_texts):
    return spark.createDataFrame([(*row, 0, "k") for row in item_texts], "item_id long, text string, score int, passage string")


def test_search_equals_scoring_every_document(docs, texts, items, item_texts):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {k * 5: Counter(term.findall(lower(t))) for k, t in enumerate(texts)}
    held = {k: c for k, c in held.items() if c}
    count, words = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    asked = defaultdict(set)
    for item, text in item_texts:
        asked[item] |= set(term.findall(lower(text)))
    expected = []
    for item, terms in asked.items():
        scores = []
        for doc, c in held.items():
            m = 100 - 90 + (90 * sum(c.values()) * count) // words
            scores.append((-sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                                * ((1_000_000_000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms if t in c), doc))
        expected += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:10], 1)]
    found = lexical_search.search(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_takes_long_query_lists_in_parts(docs, items, monkeypatch):
    whole = sorted(map(tuple, lexical_search.search(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 1500)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == whole


def test_search_of_nothing(docs, items):
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def expected_divergence(rows, least, top):
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = term.findall(lower(text))
        groups[lang].add(source)
        counts[lang, source].update(found)
        held[lang].update(set(found))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        here = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        here[None] = {t: sum(here[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()} for s, c in here.items()}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(p[None][t] - p[s][t], t.encode(), t) for t in kept if here[s][t] and p[s][t] > p[None][t]]
            for part, values in [("pair", sorted(pairs)), ("term", sorted(terms)[:top])]:
                out += [(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(values, 1)]
    return sorted(out)


def test_divergence_equals_comparing_every_term(docs, spark):
    rows = [(r.text, r.lang or "", r.source or "") for r in docs.collect()]
    for least, top in [(5, 50), (2, 3), (10_000, 5)]:
        found = source_divergence.source_divergence(docs, least, top)
        assert sorted(map(tuple, found.collect())) == expected_divergence(rows, least, top)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_divergence_over_a_wide_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 500)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [(" ".join(rng.choices(words, range(1, 3001), k=400)), "xx", f"s{k % 3}") for k in range(90)]
    found = source_divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string").repartition(3), 4, 7)
    assert sorted(map(tuple, found.collect())) == expected_divergence(rows, 4, 7)


@pytest.mark.parametrize("window, shingle, limit", [(10, 5, 10**6), (4, 2, 10**6), (4, 2, 40)])
def test_overlap_equals_a_search_at_every_word(docs, texts, items, item_texts, window, shingle, limit, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BROADCAST_SHINGLES", limit)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    named = defaultdict(set)
    for item, text in item_texts:
        own = word.findall(lower(text))
        for k in range(max(1, len(own) - window + 1) if own else 0):
            named[tuple(own[k:k + window])].add(str(item))
    expected = []
    for k, text in enumerate(texts):
        own, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in named}:
            for start in range(len(own) - size + 1):
                names = named.get(tuple(own[start:start + size]))
                if names:
                    hit.update(range(start, start + size))
                    found |= names
        expected.append((k * 5, len(own), len(hit), sorted(found)))
    found = benchmark_overlap.benchmark_overlap(docs, items, window, shingle)
    assert sorted(map(tuple, found.collect())) == expected


def test_overlap_keeps_repeated_and_unnamed_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "x"), (None, "b c"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("q", "B, c"), (None, "a")], "item_id string, text string")
    found = benchmark_overlap.benchmark_overlap(docs, items).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [
        (1, 3, 3, ["q"]), (1, 3, 3, ["q"]), (1, 1, 0, []), (None, 2, 2, ["q"]), (None, 0, 0, [])]))
    assert {r.n_hit for r in benchmark_overlap.benchmark_overlap(docs, items.limit(0)).collect()} == {0}
    assert benchmark_overlap.benchmark_overlap(docs.limit(0), items).count() == 0
