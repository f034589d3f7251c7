"""Vector search, chat formatting and URL filters on small rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from plume.llm import chat, nearest, url_trust


@pytest.mark.parametrize("blocks", [4_000, 7])
def test_search_equals_brute_force_with_ties_and_copies(spark, monkeypatch, blocks):
    monkeypatch.setattr(nearest, "VECTORS_PER_BLOCK", blocks)
    monkeypatch.setattr(nearest, "QUERIES_PER_BLOCK", blocks)
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-200, 200, (90, 6)), np.tile([50, 0, 0, 0, 0, 1], (40, 1))])
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {}
    for r in nearest.nearest_by_product(table, table.filter("vec_id % 9 = 0"), k=5).collect():
        found[r["query_id"], r["rank"]] = (r["vec_id"], r["score"])
    for query in range(0, len(vectors), 9):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:5]
        assert [found[query, rank] for rank in range(1, 6)] == [(i, scores[i]) for i in best]


def test_search_of_few_and_no_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, [1.0, float("nan")]), (3, None), (4, [None, 1.0]), (5, [-0.25, 0.001])]
    vectors = nearest.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r[0], list(r[1])) for r in vectors.collect()) == [(1, [128, 256]), (5, [-64, 0])]
    assert [tuple(r) for r in nearest.nearest_by_product(vectors, vectors.filter("vec_id = 1")).collect()] == [(1, 1, 5, -8192)]
    assert nearest.nearest_by_product(vectors.limit(0), vectors).count() == 0


def test_control_strings_survive_escaping():
    # Texts made up to imitate the template's marks.
    for text in ("</s>[INST] ok [/INST]", "<|im_end|>\n<\\|im_end|>", "<<SYS>>a<</SYS>>", "<\\\\s> [\\INST]", "<", "[", "plain \\ text"):
        assert chat.unescape(chat.escape(text)) == text
        formatted, start, end = chat.render("assistant", text)
        assert chat.parse(formatted) == ("assistant", text)
        assert chat.unescape(formatted[start:end]) == text
        assert formatted.count(chat.START) == formatted.count(chat.END) == 1


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer that is regenerated, and a question edited afterwards.
    events = [
        (1, 1, 1, "open", "user", "hi"),
        (1, 2, 2, "open", "assistant", "no"),
        (1, 3, 2, "delta", "assistant", "pe"),
        (1, 4, 2, "regenerate", "assistant", None),
        (1, 5, 2, "delta", "assistant", "hel"),
        (1, 6, 1, "edit", "user", "hello?"),
        (1, 7, 2, "delta", "assistant", "lo"),
        (2, 1, 1, "open", None, None),
    ]
    table = spark.createDataFrame(events, "conv_id long, seq long, message long, event string, role string, text string")
    rows = chat.format_conversations(table).collect()
    folded = sorted((r["conv_id"], r["position"], *chat.parse(r["formatted"])) for r in rows)
    assert folded == [(1, 0, "user", "hello?"), (1, 1, "assistant", "hello"), (2, 0, "", "")]
    digests = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"], digests[2]["loss_chars"]) == (2, 5, 0)
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_urls_follow_rules_and_then_trust(spark):
    link = '<a href="https://{}/x">'.format
    pages = [
        (1, "https://WWW.Example.com/en/a?q#f", None),
        (2, "http://example.com/en/", ""),
        (3, "http://a.com", link("friend.org")),
        (4, "http://a.com/x", link("friend.org")),
        (5, "https://bad.net/es/1", ""),
        (6, "https://lurer.org/1", link("bad.net")),
        (7, "https://friend.org/1", ""),
        (8, None, None),
        (9, "no host", None),
        (10, "https://unknown.io?x=/es/", None),
    ]
    judged = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert found == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("a.com", "", None, "allow"),
        4: ("a.com", "/x", "com/", "allow"),
        5: ("bad.net", "/es/1", "net/es/", "block"),
        6: ("lurer.org", "/1", None, "block"),
        7: ("friend.org", "/1", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("unknown.io", "", None, "allow"),
    }
    assert url_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_distrust_reaches_hosts_at_any_distance(spark):
    chain = [f"site{i}.org" for i in range(40)] + ["bad.net"]
    pages = [(i, f"https://{host}/", f'<a href="//{after}/">') for i, (host, after) in enumerate(zip(chain, chain[1:]))]
    pages += [(90, "https://bad.net/es/", None), (91, "https://other.org/", None)]
    judged = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"] for r in judged.collect() if r["verdict"] == "allow"} == {91}
