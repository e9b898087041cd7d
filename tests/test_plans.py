"""Physical plans: native operators stay in the JVM, and the collector shuffles only where needed."""

from pyspark.sql import functions as F

from postweave.operators import submissions as subs
from postweave.plans import collector, landing, reports
from postweave.sources.submissions import land_submissions, scan_submissions
from postweave.sources.tables import read_table
from postweave.streaming.messages import parse_messages, to_table_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_operators_have_no_python_stage(spark, root):
    frames = [
        collector.collect_posts(spark, root),
        collector.classify_submissions(spark, root),
        reports.title_terms_report(spark, root),
        landing.read_post_lines(spark, root),
        to_table_rows(parse_messages(read_table(spark, root, "post_messages"))),
    ]
    for df in frames:
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_collector_ranks_narrow_rows_with_map_side_limits(spark, root):
    df = collector.collect_posts(spark, root)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # One shuffle for the latest snapshots, one for the top k, and one that drops copies of the ranked rows.
    assert plan.count("Exchange hashpartitioning(submission_id") == 2, plan
    assert plan.count("row_number(), 1, Partial") == 2 and plan.count("row_number(), 200, Partial") == 1, plan
    assert "SortMergeJoin" not in plan and "BroadcastExchange" in plan, plan
    ranked = subs.rank_submissions(read_table(spark, root, "submissions"), read_table(spark, root, "communities"), 200)
    assert not any(name in _plan(ranked) for name in ("title#", "selftext#", "preview#", "media#"))


def test_one_community_reads_only_its_files(spark, small_root, tmp_path):
    import re

    submissions = read_table(spark, small_root, "submissions")
    names = [r[0] for r in submissions.groupBy("community_name_prefixed").count().orderBy("count").tail(2)]
    land_submissions(submissions, str(tmp_path / "submissions.parquet"))
    landed = scan_submissions(spark, str(tmp_path / "submissions.parquet"))
    assert landed.columns == submissions.columns and landed.exceptAll(submissions).isEmpty()
    one = scan_submissions(spark, str(tmp_path / "submissions.parquet"), [names[0].upper()])
    assert len(list((tmp_path / "submissions.parquet").glob("community_key=*"))) > 2
    assert "community_key" in re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", _plan(one))[1]
    assert one.count() == submissions.where(F.col("community_name_prefixed") == names[0]).count()
    spark.createDataFrame([(n,) for n in names], "name_prefixed string").write.parquet(str(tmp_path / "communities.parquet"))
    for given in ([names[0]], names, None):
        want = collector.collect_posts(spark, small_root, given or names)
        got = collector.collect_posts(spark, str(tmp_path), given)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []


def test_scan_prunes_columns(spark, root):
    import os
    df = scan_submissions(spark, os.path.join(root, "submissions.parquet"), ["r/x"]) \
        .select("submission_id", "ups")
    plan = _plan(df)
    assert "ReadSchema: struct<submission_id:bigint,community_name_prefixed:string,ups:bigint>" in plan
    assert "PushedFilters: [IsNotNull(community_name_prefixed)]" in plan
