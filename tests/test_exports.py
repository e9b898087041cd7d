import json
import os

from postweave.plans import collector, exports, exports_sql
from postweave.plans._sql import reference_sql
from postweave.schemas import POST_FIELDS
from postweave.streaming.messages import message_posts, parse_messages
from tests.compare import assert_same, canon, duckdb_rows

def test_delimited_round_trip(spark, root):
    assert_same(exports.export_delimited(spark, root), root, exports_sql.EXPORT_DELIMITED)


def test_digest(spark, root):
    assert_same(exports.post_digest(spark, root), root, exports_sql.POST_DIGEST)


def test_json_arrays_hold_each_community(spark, root):
    _, want = duckdb_rows(root, reference_sql("collect_posts"))
    by_community = {}
    for row in want:
        by_community.setdefault(row[4], []).append(row)
    got = {r["community"]: json.loads(r["posts_json"]) for r in
           exports.export_json_array(spark, root).collect()}
    assert set(got) == set(by_community)
    for community, rows in by_community.items():
        ordered = sorted(rows, key=lambda r: (r[8] is None, -(r[8] or 0), r[9], r[6]))
        assert [[p[f] for f in POST_FIELDS] for p in got[community]] == [list(r) for r in ordered]


def test_array_files_replace_earlier_run(spark, root, tmp_path):
    out = str(tmp_path / "arrays")
    exports.run_export_json_array(spark, root, out)
    # A folder this job does not write must survive the replacement of the others.
    os.makedirs(os.path.join(out, "kept-by-someone-else"))
    exports.run_export_json_array(spark, root, out)
    assert os.path.isdir(os.path.join(out, "kept-by-someone-else"))
    folders = [d for d in os.listdir(out) if d.startswith("folder=")]
    lines = spark.read.text(out).count()
    assert lines == len(folders) == exports.export_json_array(spark, root).count()


def test_published_messages_parse_back(spark, root):
    published = exports.publish_posts(spark, root).withColumnRenamed("value", "value")
    parsed = message_posts(parse_messages(published.selectExpr("0L AS message_id",
                                                              "current_timestamp() AS publish_time",
                                                              "value")))
    posts = collector.collect_posts(spark, root)
    fill = {c: 0 for c in ("date_iso", "num_comments", "upvotes")}
    a = sorted(canon(tuple(r)) for r in parsed.collect())
    b = sorted(canon(tuple(r)) for r in posts.fillna(fill).collect())
    assert a == b
    for line in published.limit(20).collect():
        assert sorted(json.loads(line["value"])) == sorted(POST_FIELDS)
