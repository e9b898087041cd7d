import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postweave.operators import submissions as subs
from postweave.plans import reports
from postweave.plans import reports_sql as sql
from postweave.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows

EXACT = {
    "community_daily_activity": (reports.community_daily_activity, sql.COMMUNITY_DAILY_ACTIVITY),
    "post_type_mix": (reports.post_type_mix, sql.POST_TYPE_MIX),
    "top_authors": (reports.top_authors, sql.TOP_AUTHORS),
    "author_activity": (reports.author_activity, sql.AUTHOR_ACTIVITY),
    "content_hosts": (reports.content_hosts, sql.CONTENT_HOSTS),
    "top_posts_per_day": (reports.top_posts_per_day, sql.TOP_POSTS_PER_DAY),
    "rolling_weekly_activity": (reports.rolling_weekly_activity, sql.ROLLING_WEEKLY_ACTIVITY),
    "hourly_pattern": (reports.hourly_pattern, sql.HOURLY_PATTERN),
    "daily_new_authors": (reports.daily_new_authors, sql.DAILY_NEW_AUTHORS),
    "upvote_growth": (reports.upvote_growth, sql.UPVOTE_GROWTH),
    "reject_report": (reports.reject_report, sql.REJECT_REPORT),
    "crosspost_collisions": (reports.crosspost_collisions, sql.CROSSPOST_COLLISIONS),
    "community_overlap": (reports.community_overlap, sql.COMMUNITY_OVERLAP),
    "community_coverage": (reports.community_coverage, sql.COMMUNITY_COVERAGE),
    "submission_quality": (reports.submission_quality, sql.SUBMISSION_QUALITY),
    "title_terms": (reports.title_terms_report, sql.TITLE_TERMS),
    "approx_top_terms": (reports.approx_top_terms, sql.APPROX_TOP_TERMS),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_report_matches_reference_sql(spark, root, name):
    query, text = EXACT[name]
    assert_same(query(spark, root), root, text)


def _kept_rows(spark, root):
    return subs.kept_posts(read_table(spark, root, "submissions")).collect()


def test_approx_distinct_authors_within_bound(spark, root):
    got = {r["community"]: r for r in reports.approx_distinct_authors(spark, root).collect()}
    _, want = duckdb_rows(root, sql.APPROX_DISTINCT_AUTHORS)
    assert len(got) == len(want)
    for community, rows, exact in want:
        assert got[community]["rows"] == rows
        assert abs(got[community]["authors"] - exact) <= max(0.05 * exact, 2)


def test_approx_upvote_quantiles_rank_bound(spark, root):
    values = defaultdict(list)
    for r in _kept_rows(spark, root):
        if r["upvotes"] is not None:
            values[r["community"]].append(r["upvotes"])
    got = reports.approx_upvote_quantiles(spark, root).collect()
    assert {r["community"] for r in got} == set(values)
    for r in got:
        xs = values[r["community"]]
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            assert sum(x < v for x in xs) <= (q + 0.01) * n
            assert sum(x <= v for x in xs) >= (q - 0.01) * n


def test_sample_posts_is_reproducible_and_sized(spark, root):
    first = reports.sample_posts(spark, root, fraction=0.2, seed=7)
    again = reports.sample_posts(spark, root, fraction=0.2, seed=7)
    a = sorted(tuple(r) for r in first.collect())
    assert a == sorted(tuple(r) for r in again.collect())
    assert len({r[1] for r in a}) == len(a)
    per = defaultdict(int)
    for r in _kept_rows(spark, root):
        per[r["community"]] += 1
    got = defaultdict(int)
    for r in a:
        got[r[0]] += 1
    f = 0.2
    for community, n in per.items():
        assert abs(got[community] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def _shared_weights(rows):
    authors = defaultdict(set)
    for r in rows:
        authors[r["community"]].add(r["author"])
    nodes = sorted(authors)
    w = {}
    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            s = len(authors[a] & authors[b])
            if s:
                w[(a, b)] = s
    return nodes, w


def test_community_components_brute_force(spark, root):
    nodes, w = _shared_weights(_kept_rows(spark, root))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), s in w.items():
        if s >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = {r["community"]: (r["component"], r["size"])
           for r in reports.community_components(spark, root).collect()}
    assert got == want


def test_community_rank_brute_force(spark, root):
    nodes, w = _shared_weights(_kept_rows(spark, root))
    n = len(nodes)
    out = defaultdict(float)
    for (a, b), s in w.items():
        out[a] += s
        out[b] += s
    r = {x: 1.0 / n for x in nodes}
    for _ in range(500):
        dangling = sum(r[x] for x in nodes if out[x] == 0)
        new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for (a, b), s in w.items():
            new[b] += 0.85 * r[a] * s / out[a]
            new[a] += 0.85 * r[b] * s / out[b]
        r = new
    got = {row["community"]: row["rank"] for row in reports.community_rank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[x]) < 1e-9


def test_kept_posts_plus_rejects_equal_input(spark, root):
    from postweave.plans import collector
    classified = collector.classify_submissions(spark, root)
    total = classified.count()
    kept = classified.where(F.col("reject_reason").isNull()).count()
    assert kept + classified.where(F.col("reject_reason").isNotNull()).count() == total
    assert total == read_table(spark, root, "submissions").select("submission_id").distinct().count()


@pytest.mark.parametrize("name", ["community_daily_activity", "hourly_pattern",
                                  "rolling_weekly_activity", "top_posts_per_day"])
def test_days_do_not_depend_on_session_time_zone(spark, root, name):
    query, text = EXACT[name]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(query(spark, root), root, text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_digest_and_late_posts_in_other_time_zone(spark, root):
    from postweave.plans import exports, exports_sql
    from postweave.streaming import jobs
    from postweave.streaming.messages import parse_messages
    parsed = parse_messages(read_table(spark, root, "post_messages"))
    utc_rows = sorted(tuple(r) for r in jobs.late_posts(parsed).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(exports.post_digest(spark, root), root, exports_sql.POST_DIGEST)
        assert sorted(tuple(r) for r in jobs.late_posts(parsed).collect()) == utc_rows
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_extreme_creation_times_leave_reports_whole(spark, small_root, tmp_path):
    from postweave.plans import exports, reports
    landed = read_table(spark, small_root, "submissions")
    # Made-up times that no timestamp can hold, on copies of real rows.
    odd = landed.where("NOT pinned").limit(2).withColumn("submission_id", -F.col("submission_id")) \
                .withColumn("created", F.lit(1e17)).withColumn("ups", F.lit(10**9))
    landed.unionByName(odd).write.parquet(str(tmp_path / "submissions.parquet"))
    read_table(spark, small_root, "communities").write.parquet(str(tmp_path / "communities.parquet"))
    for report in (reports.community_daily_activity, reports.top_posts_per_day, reports.rolling_weekly_activity,
                   reports.daily_new_authors, exports.post_digest):
        assert report(spark, str(tmp_path)).count() >= report(spark, small_root).count()
