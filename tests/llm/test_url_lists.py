"""Captures are judged by the entries active at their fetch time."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from wordspace.llm.url_lists import judge_captures, url_patterns

START = datetime(2026, 1, 1)


def test_patterns(table):
    rows = [("https://u@A.b.Example.org.:80/x/y.html?q=/z#/w",), ("http://example.org",), ("http://[host/..",), ("mailto:a",), (None,)]
    found = {r[0]: r[1] for r in table(rows, "url string").select("url", url_patterns("url")).collect()}
    host = "a.b.example.org"
    assert sorted(found[rows[0][0]]) == sorted([host, "b.example.org", "example.org", "org", f"{host}/", f"{host}/x/", f"{host}/x/y.html"])
    assert found["http://example.org"] == ["example.org", "org"]
    assert [found[r[0]] for r in rows[2:]] == [[], [], []]


def test_equals_replaying_the_list(table):
    rng = random.Random(6)
    patterns = ["org", "example.org", "a.example.org", "a.example.org/x/", "example.org/x"]
    entries = [(rng.choice(patterns), rng.choice(["block", "allow", "remove"]), START + timedelta(days=rng.randrange(30))) for _ in range(60)]
    urls = ["http://a.example.org/x/1", "http://EXAMPLE.org/x", "http://b.example.org/", "http://other.net/"]
    captures = [(i, rng.choice(urls), START + timedelta(days=rng.randrange(-2, 33))) for i in range(200)]
    captures += [captures[0], (900, None, START), (901, urls[0], None)]
    rows = judge_captures(table([(*c, "old") for c in captures], "id int, url string, fetched_at timestamp, action string"),
                          table([*entries, (None, "block", START), ("org", None, START), ("org", "block", None)], "pattern string, action string, dated timestamp")).collect()
    assert len(rows) == len(captures)
    order = ["remove", "allow", "block"]
    for r in rows:
        state = {}
        for pattern, action, dated in sorted(entries, key=lambda e: (e[2], order.index(e[1]))):
            if r.fetched_at and dated <= r.fetched_at:
                state[pattern] = action
        url = (r.url or "").lower().removeprefix("http://")
        host = url.split("/")[0]
        matching = [p for p, a in state.items() if a != "remove" and (("/" in p and (url == p or p.endswith("/") and url.startswith(p))) or ("/" not in p and f".{host}".endswith(f".{p}")))]
        best = max(matching, key=len, default=None)
        assert (r.pattern, r.action, r.blocked) == (best, state.get(best), state.get(best) == "block")


def test_paths_keep_their_case(table):
    urls = ["http://Example.org/Ads/x", "http://example.org/ads/x", "http://NEWS.net/a"]
    entries = table([("Example.ORG/Ads/", "block", START), ("News.net", "block", START)], "pattern string, action string, dated timestamp")
    rows = judge_captures(table([(u, START) for u in urls], "url string, fetched_at timestamp"), entries).collect()
    assert {r.url: r.pattern for r in rows} == {urls[0]: "example.org/Ads/", urls[1]: None, urls[2]: "news.net"}


def test_empty_list(table):
    captures = table([("http://a.org/", START)], "url string, fetched_at timestamp")
    assert not judge_captures(captures, table([], "pattern string, action string, dated timestamp")).first().blocked
