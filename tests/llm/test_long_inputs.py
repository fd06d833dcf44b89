"""Link trust over long ways, and very long hosts and runs of letters. All hosts, links and logins are made up for these tests."""

from __future__ import annotations

import time

from encore.llm.secrets import find_secrets
from encore.llm.url_filter import filter_urls, judge_hosts, spread


def test_distrust_reaches_hosts_many_links_away(spark):
    link = lambda i: f'<a href="https://h{i - 1}.example/">' if i else ""
    pages = spark.createDataFrame([(i, f"https://h{i}.example/", link(i)) for i in range(22)], "page_id long, url string, html string")
    got = {r.host: r for r in judge_hosts(pages, trusted=("org",), blocked=("h0.example",)).collect()}
    chain = [got[f"h{i}.example"].distrust for i in range(22)]
    assert chain[20] > 0 and chain == sorted(chain, reverse=True)
    assert got["h0.example"].verdict == got["h1.example"].verdict == "block"


def test_scores_equal_repeated_multiplication(spark):
    links = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "a", 1.0), ("c", "d", 1.0), ("d", "c", 3.0), ("d", "a", 1.0), ("x", "a", 1.0)]
    got = {r.host: r.score for r in spread(spark.createDataFrame(links, "src string, dst string, weight double"), spark.createDataFrame([("a",), ("d",)], "host string")).collect()}
    seeds, out = {"a": 0.5, "d": 0.5}, {}
    for src, _, weight in links:
        out[src] = out.get(src, 0) + weight
    want = dict(seeds)
    for _ in range(200):
        want = {h: 0.15 * seeds.get(h, 0) + 0.85 * sum(want.get(s, 0) * w / out[s] for s, d, w in links if d == h) for h in "abcdx"}
    assert "x" not in got and sum(abs(got[h] - want[h]) for h in "abcd") < 0.01


def test_kinds_of_links_are_followed_together(spark):
    """Each kind of link gets the scores that it gets alone, in as many jobs as one kind takes."""
    schema, tracker = "kind string, src string, dst string, weight double", spark.sparkContext.statusTracker()
    links = spark.createDataFrame([("up", "a", "b", 1.0), ("up", "b", "c", 1.0), ("up", "b", "a", 2.0), ("down", "c", "a", 1.0), ("down", "a", "c", 1.0)], schema)
    seeds = spark.createDataFrame([("up", "a"), ("down", "c"), ("down", "b")], "kind string, host string")

    def followed(group, links, seeds):
        spark.sparkContext.setJobGroup(group, group)
        got = {(r.kind, r.host): r.score for r in spread(links, seeds).collect()}
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return got, len(tracker.getJobIdsForGroup(group))

    together, jobs = followed("together", links, seeds)
    alone = [followed(kind, *(x.where(f"kind = '{kind}'") for x in (links, seeds))) for kind in ("up", "down")]
    apart = alone[0][0] | alone[1][0]
    assert together.keys() == apart.keys() and all(abs(together[k] - apart[k]) < 0.01 for k in apart)
    assert jobs < 1.5 * max(n for _, n in alone)


def test_hosts_of_many_labels(spark):
    begin = time.monotonic()
    long = ".".join(["a"] * 5000)
    rows = [(1, f"https://{long}.example.net/en/", None, "x"), (2, f"https://{long}.spam-farm.{long}/", "", None), (2, f"https://{long}/", "", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in filter_urls(table).collect()) == [(1, "example.net/en/", "allow"), (2, "", "allow"), (2, "", "block")]
    assert time.monotonic() - begin < 90
    assert filter_urls(table.limit(0)).count() == 0


def test_login_after_a_long_run_of_letters(spark):
    begin = time.monotonic()
    rows = [(1, "x" * 1_000_000 + " ://"), (2, "y" * 1_000_000 + "://user:pass@host"), (3, "see http://user:pass@host/")]
    got = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [("url_login", 999_969, 1_000_013)], 3: [("url_login", 4, 21)]}
    assert time.monotonic() - begin < 60
