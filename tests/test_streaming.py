import os
import shutil

import pytest
from pyspark.sql import functions as F

from postweave.operators.upsert import best_per_id, compact_posts, merge_posts, read_keyed
from postweave.sinks.batches import PublishedTable, append_batches
from postweave.schemas import POST
from postweave.sources.tables import read_table
from postweave.streaming import jobs
from postweave.streaming.messages import message_posts, parse_messages, rejected_messages
from tests.compare import canon, sort_key

# Invented topic messages covering each lenient-parsing rule: (value, kept upvotes or reason).
MESSAGES = [
    ('{"id":"a","upvotes":5}', 5),
    ("{}", 0),
    ('{"id":"a","zz":1}', 0),
    ('{"id":7}', 0),
    ("{'id':'a'}", 0),
    ('{"id":"a","upvotes":"5"}', 5),
    ('{"id":"a","upvotes":5.0}', 5),
    ('{"id":"a","upvotes":3000000000}', 3000000000),
    ('{"id":"a","upvotes":5.5}', "bad_number"),
    ('{"id":"a","upvotes":"x"}', "bad_number"),
    ('{"id":"a","upvotes":99999999999999999999}', "bad_number"),
    ("{bad", "malformed"),
    ("null", "malformed"),
    ('[{"id":"a"}]', "malformed"),
    ("", "empty"),
    ("  ", "empty"),
]


def _messages(spark):
    rows = [(i, f"2026-01-01 00:00:{i:02d}", v) for i, (v, _) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "message_id long, publish_time string, value string") \
                .withColumn("publish_time", F.col("publish_time").cast("timestamp"))


def test_lenient_parsing_rules(spark):
    parsed = parse_messages(_messages(spark))
    kept = {r["message_id"]: r for r in message_posts(parsed, extra=["message_id"]).collect()}
    rejected = {r["message_id"]: r["reason"] for r in rejected_messages(parsed).collect()}
    for i, (_, expected) in enumerate(MESSAGES):
        if isinstance(expected, int):
            assert kept[i]["upvotes"] == expected, MESSAGES[i]
            assert kept[i]["num_comments"] == 0 and kept[i]["date_iso"] == 0
        else:
            assert rejected[i] == expected, MESSAGES[i]
    assert kept[3]["id"] == "7"
    assert len(kept) + len(rejected) == len(MESSAGES)


def _batch(spark, root):
    return parse_messages(read_table(spark, root, "post_messages"))


def _same(df_a, df_b):
    a = sorted((canon(tuple(r)) for r in df_a.collect()), key=sort_key)
    b = sorted((canon(tuple(r)) for r in df_b.collect()), key=sort_key)
    assert a == b


@pytest.mark.parametrize("name,batch_fn", [
    ("stream_window_counts", jobs.window_counts),
    ("stream_sliding_upvotes", jobs.sliding_upvotes),
    ("stream_late_posts", jobs.late_posts),
    ("stream_author_sessions", lambda parsed: jobs.author_sessions(jobs.author_events(parsed))),
    ("stream_running_totals", jobs.running_totals),
])
def test_stream_aggregate_equals_batch(spark, root, name, batch_fn):
    _same(getattr(jobs, name)(spark, root), batch_fn(_batch(spark, root)))


def test_ingest_equals_batch_and_rejects_complete(spark, root):
    batch = _batch(spark, root)
    _same(jobs.ingest_stream(spark, root), message_posts(batch))
    _same(jobs.message_rejects(spark, root), rejected_messages(batch))
    total = read_table(spark, root, "post_messages").count()
    assert message_posts(batch).count() + rejected_messages(batch).count() == total


def test_dedup_upsert_folders_and_join(spark, root):
    batch = _batch(spark, root)
    posts = message_posts(batch, extra=["message_id", "publish_time"])
    _same(jobs.stream_dedup_messages(spark, root), posts.dropDuplicates(["message_id"]))
    _same(jobs.stream_upsert_posts(spark, root), best_per_id(message_posts(batch)))
    folders = jobs.stream_to_folders(spark, root)
    assert folders.count() == message_posts(batch).count()
    assert folders.where(F.col("community").isNull() & (F.col("folder") != "__null__")).count() == 0
    joined = jobs.stream_with_communities(spark, root)
    assert joined.count() == message_posts(batch).count()
    assert joined.where(F.col("community_id").isNotNull()).count() > 0


def _land(df, staging, target):
    """Writes ``df`` as one Parquet file at ``target``, as a landing process would."""
    df.coalesce(1).write.parquet(str(staging))
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    shutil.copy(os.path.join(staging, part), target)


def test_restart_neither_loses_nor_repeats(spark, root, tmp_path):
    messages = read_table(spark, root, "post_messages")
    first, second = messages.randomSplit([0.5, 0.5], seed=3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(first, tmp_path / "part-1", os.path.join(landing, "post_messages-1.parquet"))
    out, rejects, ckpt = (str(tmp_path / n) for n in ("posts", "rejects", "ckpt"))

    def run():
        jobs._finish(jobs.run_ingest_stream(jobs.message_stream(spark, landing), out, rejects, ckpt))

    run()
    run()
    assert jobs.read_ingested(spark, out).count() == message_posts(parse_messages(first)).count()
    _land(second, tmp_path / "part-2", os.path.join(landing, "post_messages-2.parquet"))
    run()
    _same(jobs.read_ingested(spark, out), message_posts(parse_messages(messages)))


def test_upsert_is_split_invariant(spark, small_root, tmp_path):
    posts = message_posts(_batch(spark, small_root))
    a, b = posts.randomSplit([0.5, 0.5], seed=5)
    table = str(tmp_path / "t")
    for part in (a, b, b):
        merge_posts(part, table)
    _same(read_keyed(spark, table), best_per_id(posts))
    compact_posts(spark, table, str(tmp_path / "compact"))
    assert spark.read.parquet(str(tmp_path / "compact")).count() == best_per_id(posts).count()
    _same(read_keyed(spark, str(tmp_path / "compact")), best_per_id(posts))


def test_stream_continues_a_merged_table(spark, small_root, tmp_path):
    table = str(tmp_path / "t")
    batch = spark.createDataFrame([{"id": "only-batch", "upvotes": 1}], POST)
    merge_posts(batch, table)
    for checkpoint in ("a", "b"):
        jobs._finish(jobs.run_upsert_stream(jobs.message_stream(spark, small_root), table, str(tmp_path / checkpoint)))
    _same(read_keyed(spark, table), best_per_id(message_posts(_batch(spark, small_root)).unionByName(batch)))


def test_text_stream_to_table_rows(spark, tmp_path):
    from postweave.streaming.messages import parse_post_messages, read_post_stream
    folder = tmp_path / "topic"
    folder.mkdir()
    # Made-up messages as a topic would deliver them, one per line, one sent twice.
    (folder / "m1.txt").write_text('{"id":"a","upvotes":"5"}\n{bad\n{"id":"a","upvotes":"5"}\n',
                                   encoding="utf-8")
    out = str(tmp_path / "rows")
    q = append_batches(parse_post_messages(read_post_stream(spark, str(folder))), out,
                       str(tmp_path / "ckpt"))
    q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert [(r["id"], r["upvotes"], r["num_comments"]) for r in rows] == [("a", 5, 0), ("a", 5, 0)]


def test_group_by_community_and_submission_scan(spark, root):
    from postweave.operators.submissions import group_by_community
    from postweave.plans import collector
    from postweave.sources.submissions import scan_submissions
    posts = collector.collect_posts(spark, root)
    grouped = group_by_community(posts)
    assert grouped.select(F.sum(F.size("posts"))).first()[0] == posts.count()
    one = scan_submissions(spark, os.path.join(root, "submissions.parquet"), ["R/FAGIMEKWORKS"])
    assert one.select("community_name_prefixed").distinct().count() <= 1


def test_watermarked_windows_close_with_bounded_state(spark, root, tmp_path):
    exact = {(r["community"], r["window_start"]): r["messages"]
             for r in jobs.window_counts(_batch(spark, root)).collect()}
    out, ckpt = str(tmp_path / "closed"), str(tmp_path / "ckpt")
    aggregated = jobs.window_counts(jobs.message_stream(spark, root), lateness="1 hour")
    jobs._finish(jobs.run_closed_windows(aggregated, out, ckpt))
    closed = spark.read.parquet(out).collect() if os.path.exists(out) else []
    for r in closed:
        assert r["messages"] <= exact[(r["community"], r["window_start"])]


def test_reject_counts_stream_equals_batch(spark, root):
    batch = _batch(spark, root)
    _same(jobs.stream_reject_counts(spark, root), jobs.reject_counts(batch))
    total = jobs.reject_counts(batch).agg(F.sum("messages")).first()[0]
    assert total == rejected_messages(batch).count()


def _split_landing(spark, root, tmp_path, parts=2):
    messages = read_table(spark, root, "post_messages")
    pieces = messages.randomSplit([1.0] * parts, seed=11)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    return messages, pieces, landing


def test_stateful_jobs_restart_without_loss_or_double_count(spark, root, tmp_path):
    messages, (first, second), landing = _split_landing(spark, root, tmp_path)
    counts = PublishedTable(spark, str(tmp_path / "counts"), None, ["community", "window_start"])
    dedup_out = str(tmp_path / "dedup")
    folders_out = str(tmp_path / "folders")

    def run_all():
        parsed = jobs.message_stream(spark, landing)
        aggregated = jobs.window_counts(parsed)
        counts.schema = aggregated.schema
        jobs._finish(jobs.run_published_aggregate(aggregated, counts, str(tmp_path / "c1")))
        jobs._finish(jobs.run_dedup_messages(parsed, dedup_out, str(tmp_path / "c2")))
        jobs._finish(jobs.run_stream_to_folders(parsed, folders_out, str(tmp_path / "c3")))

    _land(first, tmp_path / "p1", os.path.join(landing, "post_messages-1.parquet"))
    run_all()
    _land(second, tmp_path / "p2", os.path.join(landing, "post_messages-2.parquet"))
    run_all()
    run_all()
    batch = _batch(spark, root)
    _same(counts.read(), jobs.window_counts(batch))
    posts = message_posts(batch, extra=["message_id", "publish_time"])
    assert spark.read.parquet(dedup_out).count() == posts.select("message_id").distinct().count()
    assert spark.read.json(folders_out).count() == message_posts(batch).count()


def test_running_totals_published_after_every_batch(spark, root, tmp_path):
    messages, pieces, landing = _split_landing(spark, root, tmp_path, parts=3)
    for i, piece in enumerate(pieces):
        _land(piece, tmp_path / f"p{i}", os.path.join(landing, f"post_messages-{i}.parquet"))
    table = PublishedTable(spark, str(tmp_path / "totals"), None)
    aggregated = jobs.running_totals(jobs.message_stream(spark, landing, max_files_per_trigger=1))
    table.schema = aggregated.schema
    jobs._finish(jobs.run_published_aggregate(aggregated, table, str(tmp_path / "ckpt")))
    assert table.last_commit()["ingest_batch"] == 2
    _same(table.read(), jobs.running_totals(_batch(spark, root)))
    first = table.read(0).agg(F.sum("messages")).first()[0]
    assert first == message_posts(parse_messages(pieces[0])).count()


def _kept_rows(spark, root):
    parsed = _batch(spark, root)
    return parsed.where(F.col("reject_reason").isNull()).collect()


def test_sessions_windows_and_lateness_brute_force(spark, root):
    import datetime as dt
    from collections import defaultdict

    rows = _kept_rows(spark, root)
    epoch = dt.datetime(1970, 1, 1)

    by_author = defaultdict(list)
    for r in rows:
        if r["author"] is not None:
            by_author[r["author"]].append((r["date_iso"], r["community"]))
    want_sessions = set()
    for author, events in by_author.items():
        events.sort(key=lambda e: e[0])
        start = last = events[0][0]
        members = [events[0]]
        for t, c in events[1:] + [(None, None)]:
            if t is None or t - last > 1800:
                want_sessions.add((author, start, last + 1800, len(members),
                                   len({m[1] for m in members if m[1] is not None})))
                if t is None:
                    break
                start, members = t, []
            last = t
            members.append((t, c))
    got_sessions = {(r["author"], int((r["session_start"] - epoch).total_seconds()),
                     int((r["session_end"] - epoch).total_seconds()), r["messages"], r["communities"])
                    for r in jobs.author_sessions(jobs.author_events(_batch(spark, root))).collect()}
    assert got_sessions == want_sessions

    sliding = defaultdict(lambda: [0, 0])
    for r in rows:
        t = r["date_iso"]
        first = (t // 900) * 900 - 2700
        for start in range(first, first + 3600, 900):
            if start <= t < start + 3600:
                cell = sliding[(r["community"], start)]
                cell[0] += 1
                cell[1] += r["upvotes"]
    got = {(r["community"], int((r["window_start"] - epoch).total_seconds())): [r["messages"], r["upvotes"]]
           for r in jobs.sliding_upvotes(_batch(spark, root)).collect()}
    assert got == dict(sliding)

    late = defaultdict(lambda: [0, 0, None])
    for r in rows:
        if not r["date_iso_present"]:
            continue
        published = int((r["publish_time"] - epoch).total_seconds() // 1)
        lag = published - r["date_iso"]
        cell = late[(r["community"], (epoch + dt.timedelta(seconds=published)).date())]
        cell[0] += 1
        cell[1] += lag > 21600
        cell[2] = lag if cell[2] is None else max(cell[2], lag)
    got = {(r["community"], r["day"]): [r["messages"], r["late"], r["max_lag"]]
           for r in jobs.late_posts(_batch(spark, root)).collect()}
    assert got == dict(late)


def test_ingest_into_catalog_tables(spark, root, tmp_path):
    messages, (first, second), landing = _split_landing(spark, root, tmp_path)
    spark.sql("CREATE DATABASE IF NOT EXISTS forum")

    def run():
        jobs._finish(jobs.run_ingest_stream(jobs.message_stream(spark, landing), "forum.posts",
                                            "forum.rejects", str(tmp_path / "ckpt")))

    _land(first, tmp_path / "p1", os.path.join(landing, "post_messages-1.parquet"))
    run()
    _land(second, tmp_path / "p2", os.path.join(landing, "post_messages-2.parquet"))
    run()
    run()
    _same(spark.table("forum.posts").drop("ingest_query", "ingest_batch"), message_posts(_batch(spark, root)))
    assert spark.table("forum.rejects").count() == rejected_messages(_batch(spark, root)).count()


def test_second_checkpoint_adds_to_the_same_target(spark, small_root, tmp_path):
    posts, rejects = str(tmp_path / "posts"), str(tmp_path / "rejects")
    for checkpoint in ("a", "b", "a"):
        query = jobs.run_ingest_stream(jobs.message_stream(spark, small_root), posts, rejects,
                                       str(tmp_path / checkpoint))
        query.awaitTermination()
    once = message_posts(_batch(spark, small_root))
    _same(jobs.read_ingested(spark, posts), once.unionByName(once))


def test_second_checkpoint_keeps_other_outputs(spark, small_root, tmp_path):
    dedup, folders = str(tmp_path / "dedup"), str(tmp_path / "folders")
    totals = PublishedTable(spark, str(tmp_path / "totals"), None)
    parsed = jobs.message_stream(spark, small_root)
    aggregated = jobs.running_totals(parsed)
    totals.schema = aggregated.schema
    for checkpoint in ("a", "b", "a"):
        jobs._finish(jobs.run_dedup_messages(parsed, dedup, str(tmp_path / f"{checkpoint}1")))
        jobs._finish(jobs.run_stream_to_folders(parsed, folders, str(tmp_path / f"{checkpoint}2")))
        jobs._finish(jobs.run_published_aggregate(aggregated, totals, str(tmp_path / f"{checkpoint}3")))
    kept = message_posts(_batch(spark, small_root), extra=["message_id"])
    assert spark.read.parquet(dedup).count() == 2 * kept.select("message_id").distinct().count()
    assert jobs.read_folders(spark, folders).count() == 2 * kept.count()
    _same(totals.read(), jobs.running_totals(_batch(spark, small_root)))


def test_table_folders_stream_like_files(spark, small_root, tmp_path):
    messages = read_table(spark, small_root, "post_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "post_messages.parquet"))
    _same(jobs.ingest_stream(spark, str(tmp_path)), message_posts(parse_messages(messages)))


def test_extreme_times_leave_other_messages_alone(spark):
    # Made-up messages: an ordinary one, and two whose time no timestamp can hold.
    rows = [(i, f'{{"id":"{i}","author":"a","community":"r/x","upvotes":1,"date_iso":{t}}}')
            for i, t in enumerate([1000, (1 << 63) - 1, -(1 << 63)])]
    parsed = parse_messages(spark.createDataFrame(rows, "message_id long, value string")
                            .withColumn("publish_time", F.timestamp_seconds(F.lit(1600))))
    counts = {r["window_start"] and r["window_start"].minute: r["messages"] for r in jobs.window_counts(parsed).collect()}
    assert counts == {10: 1, None: 2}
    assert jobs.sliding_upvotes(parsed).agg(F.sum("messages")).first()[0] == 4 + 2
    assert jobs.author_sessions(jobs.author_events(parsed)).count() == 3
    day = jobs.late_posts(parsed).first()
    assert (day["messages"], day["late"], day["max_lag"]) == (3, 1, (1 << 63) - 1)


def test_published_table_reads_from_the_last_full_result(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from postweave.sinks.batches import PublishedTable

    schema = StructType([StructField("name", StringType()), StructField("n", LongType())])
    table = PublishedTable(spark, str(tmp_path / "counts"), schema, keys=["name"], full_every=3)
    assert table.read().count() == 0
    want, states = {}, []
    # The last batch comes twice, as after a failure.
    for batch in (0, 1, 2, 3, 4, 5, 5):
        changed = {"every": batch, f"only {batch}": batch * 10}
        want |= changed
        states.append(dict(want))
        table.commit(spark.createDataFrame(list(changed.items()), schema), batch)
        assert dict(map(tuple, table.read().collect())) == want
    assert all(dict(map(tuple, table.read(batch).collect())) == states[batch] for batch in range(6))
    plan = table.read(4)._jdf.queryExecution().executedPlan().toString()
    assert "(ingest_batch#" in plan and " > 2)" in plan
