"""Pacing and recording of downloads, and listing of large folders. Fetchers stand in for the network."""

import os
import time

import pytest

from postweave.sources.fetch_record import fetch_recorded


def logging_fetcher(log, fails=lambda url: False, answer=lambda url: (200, url.encode())):
    """Notes every request with its time; ``fails`` ends the task as a lost executor would."""
    def factory():
        def fetch(url):
            with open(log, "a") as lines:
                lines.write(f"{time.time()} {url}\n")
            if fails(url):
                raise SystemExit("made-up failure")
            return answer(url)
        return fetch
    return factory


def requests(log):
    return [(float(at), url) for at, url in (line.split() for line in open(log))] if os.path.exists(log) else []


def test_rerun_requests_only_what_has_no_answer(spark, tmp_path):
    log, record = str(tmp_path / "log"), str(tmp_path / "record")
    urls = [f"http://h{i % 3}.example/{i}" for i in range(60)]
    frame = spark.createDataFrame([(u,) for u in [*urls, *urls[:9], "ftp://h.example/no", None]], "url string")
    broken = logging_fetcher(log, fails=lambda url: url.endswith("/37"))
    with pytest.raises(Exception, match="made-up failure"):
        fetch_recorded(frame, record, broken, wave_urls=6, partitions=2).collect()
    stored = {r.url for r in spark.read.parquet(record).collect()}
    assert 0 < len(stored) < 60
    os.remove(log)
    silent = lambda url: (None, None) if url.endswith("/5") else (404, None) if url.endswith("/6") else (200, b"x")
    rest = fetch_recorded(frame, record, logging_fetcher(log, answer=silent), wave_urls=6).collect()
    asked = [url for _, url in requests(log)]
    assert sorted(asked) == sorted(set(urls) - stored)
    assert sorted(r.url for r in rest) == sorted(urls)
    os.remove(log)
    again = {r.url: r.status for r in fetch_recorded(frame, record, logging_fetcher(log)).collect()}
    unanswered = [u for u in urls if u.endswith("/5") and u not in stored]
    assert [url for _, url in requests(log)] == unanswered and set(again) == set(urls)
