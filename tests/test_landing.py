import pytest

from postweave.plans import landing
from postweave.plans import landing_sql as sql
from postweave.sources import post_files
from tests.compare import assert_same

EXACT = {
    "read_post_lines": (landing.read_post_lines, sql.READ_POST_LINES),
    "quarantine_post_lines": (landing.quarantine_post_lines, sql.QUARANTINE_POST_LINES),
    "landing_file_audit": (landing.landing_file_audit, sql.LANDING_FILE_AUDIT),
    "load_posts": (landing.load_posts, sql.LOAD_POSTS),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, root, name):
    query, text = EXACT[name]
    assert_same(query(spark, root), root, text)


# Invented landed lines covering each parsing rule.
LINES = [
    ("f", 1, '{"id": "a", "upvotes": 5, "title": "caf\\u00e9"}'),
    ("f", 2, '  {"id": "b", "type": "self"}  '),
    ("f", 3, ""),
    ("f", 4, "   "),
    ("f", 5, '[{"id": "c"}, {"id": "d", "date_iso": 7}]'),
    ("f", 6, "[]"),
    ("f", 7, '{"id": "e", "upvotes": 5.0}'),
    ("f", 8, '{"id": "e", "upvotes": "5"}'),
    ("f", 9, '{"id": 7}'),
    ("f", 10, '{"id": "e", "upvotes": 99999999999999999999}'),
    ("f", 11, '{"id": "x", "title": "trunc'),
    ("f", 12, "null"),
    ("f", 13, '[1, {"id": "z"}]'),
    ("f", 14, '{"id": "g", "zz": {"a": [1]}, "content": null}'),
    ("f", 15, "{'id': 'h'}"),
    ("f", 16, '{"id": "q"} x'),
    ("f", 17, '[{"id": "r"}] ]x'),
]


def test_parsing_rules(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, value string")
    classified = post_files.classify_lines(lines)
    posts = {(r["line_no"], r["element"]): r for r in post_files.posts_from_lines(classified).collect()}
    assert sorted(posts) == [(1, 0), (2, 0), (5, 0), (5, 1), (14, 0)]
    assert posts[(1, 0)]["title"] == "café" and posts[(1, 0)]["upvotes"] == 5
    assert posts[(5, 1)]["date_iso"] == 7 and posts[(14, 0)]["content"] is None
    quarantined = {r["line_no"]: r["reason"]
                   for r in post_files.quarantined_lines(classified).collect()}
    assert quarantined == {3: "blank", 4: "blank", 7: "malformed", 8: "malformed",
                           9: "malformed", 10: "malformed", 11: "malformed", 12: "malformed",
                           13: "malformed", 15: "malformed", 16: "malformed", 17: "malformed"}


def test_strict_mode_fails_on_malformed_line(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no long, value string")
    with pytest.raises(Exception, match="malformed post line"):
        post_files.read_posts(lines, strict=True).collect()


def test_load_appends_and_doubles(spark, root, tmp_path):
    table = str(tmp_path / "posts")
    first = landing.run_load_posts(spark, root, table).count()
    landing.run_load_posts(spark, root, table)
    assert spark.read.parquet(table).count() == 2 * first


def test_read_landed_files_round_trip(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "picsposts.json").write_text('{"id": "a"}\n\n{"id": "b"}\n', encoding="utf-8")
    rows = sorted((r["line_no"], r["value"])
                  for r in post_files.read_jsonl_files(spark, str(folder)).collect())
    assert rows == [(1, '{"id": "a"}'), (2, ""), (3, '{"id": "b"}')]


def test_line_numbers_exact_across_splits(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up post files: one large enough to be read in many splits, one small.
    big = [f'{{"id": "{i:06d}", "title": "{"x" * (i % 37)}"}}' for i in range(3000)]
    (folder / "bigposts.json").write_text("\n".join(big) + "\n", encoding="utf-8")
    (folder / "smallposts.json").write_text('{"id": "a"}\n\n{"id": "b"}', encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = post_files.read_jsonl_files(spark, str(folder))
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 5
        got = {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): r["value"] for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("bigposts.json", i + 1): v for i, v in enumerate(big)}
    want.update({("smallposts.json", 1): '{"id": "a"}', ("smallposts.json", 2): "",
                 ("smallposts.json", 3): '{"id": "b"}'})
    assert got == want
    whole = post_files.read_jsonl_files(spark, str(folder), whole_files=True).collect()
    assert {(r["file_name"].rsplit("/", 1)[-1], r["line_no"]): r["value"] for r in whole} == want


def test_read_posts_jsonl_from_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # Made-up post file: one object line, one array line, one truncated line.
    (folder / "picsposts.json").write_text(
        '{"id": "a", "upvotes": 1}\n[{"id": "b"}, {"id": "c"}]\n{"id": "d", "ti\n', encoding="utf-8")
    posts = sorted((r["line_no"], r["element"], r["id"])
                   for r in post_files.read_posts_jsonl(spark, str(folder)).collect())
    assert posts == [(1, 0, "a"), (2, 0, "b"), (2, 1, "c")]
    with pytest.raises(Exception, match="malformed post line"):
        post_files.read_posts_jsonl(spark, str(folder), strict=True).collect()


def test_a_line_or_message_is_exactly_one_json_value(spark):
    from postweave.sources.post_files import classify_lines
    from postweave.streaming.messages import parse_messages

    # Made-up lines: whole values first, then joined ones and ones with text after them.
    texts = ['{"id":"a"}', ' {"id":"a"} ', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"id":"a"} x', '{"id":"a"}]',
             '{"id":"a"},"x":1', '{"id":"a"},"v":{"id":"b"}', '{"id":"a"}],[', '{"id":"a"},"end":"x"', '"{}"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "message_id long, value string")
    lines = classify_lines(rows.select("message_id", "value")).orderBy("message_id").collect()
    assert [r.line_status for r in lines] == ["ok", "ok"] + ["malformed"] * 9
    parsed = parse_messages(rows).orderBy("message_id").collect()
    assert [r.reject_reason for r in parsed] == [None, None] + ["malformed"] * 9


def test_loading_files_takes_one_pass(spark, tmp_path):
    # Made-up post file: a post, an array of two, and a line that is no JSON.
    (tmp_path / "aposts.json").write_text('{"id":"a","type":"self"}\n[{"id":"b","type":"link"},{"id":"c","type":"self"}]\nno\n')
    lines = post_files.read_jsonl_files(spark, str(tmp_path), line_numbers=False)
    posts = landing.routed_posts(lines)
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and plan.count("FileScan") == 1
    assert sorted(r.id for r in posts.collect()) == ["a", "b", "c"]
    assert post_files.read_posts(lines).columns[:2] == ["file_name", "element"]
    with pytest.raises(post_files.MalformedLineError, match="aposts.json: 'no'"):
        post_files.read_posts(lines, strict=True)
