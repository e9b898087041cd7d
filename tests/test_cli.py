import os

from postweave.__main__ import build_parser, run


def test_command_line_jobs(spark, root, tmp_path):
    out = str(tmp_path)
    parser = build_parser()
    run(parser.parse_args(["collect", "--root", root, "--posts", f"{out}/posts",
                           "--rejects", f"{out}/rejects", "--communities", "r/fagimekWorks",
                           "--limit", "10"]), spark)
    assert spark.read.json(f"{out}/posts").count() > 0
    run(parser.parse_args(["load", "--root", root, "--table", f"{out}/table"]), spark)
    assert spark.read.parquet(f"{out}/table").count() > 0
    run(parser.parse_args(["ingest", "--root", root, "--posts", f"{out}/sp", "--rejects",
                           f"{out}/sr", "--checkpoint", f"{out}/ck"]), spark)
    assert os.path.isdir(f"{out}/sp")
    run(parser.parse_args(["export", "--root", root, "--out", f"{out}/exports"]), spark)
    run(parser.parse_args(["ingest", "--source", f"{out}/exports/messages", "--posts", f"{out}/tp",
                           "--rejects", f"{out}/tr", "--checkpoint", f"{out}/tk"]), spark)
    assert spark.read.parquet(f"{out}/tp").count() == spark.read.text(f"{out}/exports/messages").count()
    run(parser.parse_args(["load", "--root", root, "--files", f"{out}/posts", "--table", f"{out}/filed"]), spark)
    assert 0 < spark.read.parquet(f"{out}/filed").count() <= 10
