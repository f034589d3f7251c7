"""Exact duplicates, collocations and source divergence against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plume.llm import collocations, divergence, exact_duplicates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def docs(spark):
    """Texts from few words in three languages, with odd texts, copies and columns named like the results."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "One", "12 ½ --", "É é İ ß\x00x", "x" * 40_000, "tie\ttie.tie\x0btie"]
    rows = [(text, lang, source) for text in texts for lang, source in (("en", "a"), (None, None), ("empty", "a"))]
    rows = [r for r in rows if r[1] != "empty" or not r[0]]
    for i in range(400):
        words = [rng.choice("red blue New York city Big apple pie of the in".split()) for _ in range(rng.randrange(1, 40))]
        text = "".join(word + rng.choice(["  ", " ", " ", " ", ", ", ".\r\n", "!"]) for word in words)
        rows.append((text, rng.choice(["en", "de"]), rng.choice("aaaabcd")))
        if i % 9 == 0:
            rows.append((text.replace(" ", "\t", 2) + " " * (i % 2), "en", "b"))
    rows = [(i, *row, "other", 1) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, hash string, n int")


def _expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(str.maketrans("", "", " \t\n\x0b\x0c\r"))].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())
        for bare, members in groups.items()
        for _, doc_id in members
    }


def test_equal_texts_are_grouped_whatever_the_hash(docs):
    expected = _expected_groups([(r["doc_id"], r["text"]) for r in docs.collect()])
    weak = lambda bare: F.unhex(F.lpad(F.hex(F.length(bare) % 50), 2, "0"))
    for hash_of in (exact_duplicates.content_hash, weak):
        found = exact_duplicates.exact_groups(docs, hash_of).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    left = exact_duplicates.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, row in expected.items() if row[2]}


def test_duplicate_groups_of_odd_tables(spark, docs):
    assert exact_duplicates.exact_groups(docs.limit(0)).count() == 0
    rows = [(1, "a b"), (1, "a b"), (None, "ab"), (2, "ab  ")]
    found = exact_duplicates.exact_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found} == {
        (1, 2, 4, False),
        (None, 2, 4, False),
        (2, 2, 4, True),
    }


def _expected_collocations(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            spans = [(i, j) for i in range(len(words)) for j in range(i + 1, min(i + 4, len(words)) + 1)]
            counts[lang or "und"].update(tuple(words[i:j]) for i, j in spans)
    expected = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        longer[phrase[i:j]] = max(longer[phrase[i:j]], a)
        scored = []
        for phrase, a in candidates.items():
            if 100 * longer[phrase] < 80 * a:
                cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(expected)


@pytest.mark.parametrize("top, chunk_words", [(2_000, 1_500_000), (25, 300)])
def test_collocations_equal_counting_every_phrase(docs, monkeypatch, top, chunk_words):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(collocations, "TILE_WORDS", chunk_words)
    expected = _expected_collocations([(r["text"], r["lang"]) for r in docs.collect()], top, 5)
    assert len(expected) >= 2 * min(top, 50)
    assert sorted(map(tuple, collocations.mine_collocations(docs, top, 5).collect())) == expected


def test_collocations_of_texts_without_phrases(docs):
    assert collocations.mine_collocations(docs.limit(0)).count() == 0
    assert collocations.mine_collocations(docs.filter("text is null")).count() == 0


def test_tiles_are_counted_alike_dense_and_sparse():
    rng = np.random.default_rng(3)
    addresses, counts = rng.integers(0, 500, 2_000), rng.integers(1, 9, 2_000)
    expected = Counter()
    for address, n in zip(addresses.tolist(), counts.tolist()):
        expected[address] += n
    for size in (500, 1 << 50):
        distinct, totals, places = collocations.count_tile(addresses, counts, size)
        assert {a: n for a, n in zip(distinct.tolist(), totals.tolist()) if n} == expected
        assert (distinct[places] == addresses).all()


def _expected_divergence(rows, top):
    counts, holders = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or ""][source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    expected = []
    for lang, by_source in counts.items():
        kept = [term for term, n in holders[lang].items() if n >= 3]
        whole = sum(by_source.values(), Counter())
        p = {}
        for source, found in [*by_source.items(), (None, whole)]:
            total = sum(found[term] for term in kept) + len(kept)
            p[source] = [1 + 1_000_000_000 * (found[term] + 1) // total for term in kept]
        apart = lambda a, b: [(x - y) ** 2 // y for x, y in zip(p[a], p[b])]
        for source, found in by_source.items():
            pairs = sorted((-sum(apart(source, other)), other) for other in by_source if other != source)
            terms = zip(apart(source, None), kept, p[source], p[None])
            terms = sorted((-value, term.encode()) for value, term, x, y in terms if found[term] and x > y)[:top]
            expected += [(lang, source, "pair", item, -value, rank) for rank, (value, item) in enumerate(pairs, 1)]
            expected += [(lang, source, "term", item.decode(), -value, rank) for rank, (value, item) in enumerate(terms, 1)]
    return sorted(expected)


@pytest.mark.parametrize("top, shard_bytes, block", [(200, 16 << 20, 400_000), (3, 10_000, 20)])
def test_source_divergence_equals_comparing_every_term(docs, monkeypatch, top, shard_bytes, block):
    monkeypatch.setattr(divergence, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(divergence.sorted_runs, "__defaults__", (block,))
    expected = _expected_divergence([(r["text"], r["lang"], r["source"]) for r in docs.collect()], top)
    assert sorted(map(tuple, divergence.source_divergence(docs, top).collect())) == expected


def test_source_divergence_of_odd_tables(spark, docs):
    assert divergence.source_divergence(docs.limit(0)).count() == 0
    rows = [("rare words", "en", "a"), (None, "en", "b"), ("7", "en", None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert {r["value"] for r in found.collect()} == {0}
    assert found.count() == 6
