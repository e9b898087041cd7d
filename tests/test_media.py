import hashlib
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postweave.operators.images import MeanColourDetector, inspect_image, png_rgb
from postweave.plans import media
from postweave.plans import media_sql as sql
from postweave.sources.tables import read_table
from tests.compare import assert_same

EXACT = {
    "fetch_media": (media.fetch_media, sql.FETCH_MEDIA),
    "media_fetch_report": (media.media_fetch_report, sql.MEDIA_FETCH_REPORT),
    "training_key_collisions": (media.training_key_collisions, sql.TRAINING_KEY_COLLISIONS),
    "build_training_set": (media.build_training_set, sql.BUILD_TRAINING_SET),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, root, name):
    query, text = EXACT[name]
    assert_same(query(spark, root), root, text)


def _png(pixels, width, height, colour=2, filters=None):
    """Builds a PNG from RGB rows with the given per-row filter (0 none, 1 sub)."""
    raw = b""
    channels = 3 if colour == 2 else 1
    for y in range(height):
        row = bytes(pixels[y * width * channels:(y + 1) * width * channels])
        kind = (filters or [0] * height)[y]
        if kind == 1:
            row = bytes((row[i] - (row[i - channels] if i >= channels else 0)) & 0xFF
                        for i in range(len(row)))
        raw += bytes([kind]) + row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_decoder_and_detector_on_built_pictures():
    red = _png([250, 52, 228] * 4, 2, 2)
    assert inspect_image(red) == ("png", 2, 2, True)
    assert [(d, round(s, 6)) for d, s, _ in MeanColourDetector()(red)] == [
        ("red", round(250 / 255, 6)), ("blue", round(228 / 255, 6))]
    mixed = _png([0, 0, 0, 200, 200, 200, 10, 20, 30, 40, 50, 60], 2, 2, filters=[1, 1])
    assert png_rgb(mixed).mean(axis=0).tolist() == [62.5, 67.5, 72.5]
    assert inspect_image(red[:-12])[3] is False
    assert inspect_image(red[:20]) == ("png", None, None, False)
    assert inspect_image(b"GIF89a\x01\x00\x01\x00\x00\x00\x00;")[:3] == ("gif", 1, 1)
    assert inspect_image(b"  <html>")[0] == "html"
    assert inspect_image(b"")[0] == "empty" and inspect_image(None)[0] == "none"


def test_label_media_matches_python(spark, root):
    rows = read_table(spark, root, "media_objects").dropDuplicates(["url"]).collect()
    detector = MeanColourDetector()
    want = sorted((r["url"], d, round(s, 9), round(t, 9)) for r in rows if r["status"] == 200
                  for d, s, t in detector(r["body"]))
    got = sorted((r["url"], r["description"], round(r["score"], 9), round(r["topicality"], 9))
                 for r in media.label_media(spark, root).collect())
    assert got == want


def test_media_formats_and_duplicates(spark, root):
    formats = {r["url"]: r for r in media.media_formats(spark, root).collect()}
    rows = read_table(spark, root, "media_objects").dropDuplicates(["url"]).collect()
    assert len(formats) == len(rows)
    for r in rows:
        assert tuple(formats[r["url"]][c] for c in ("format", "width", "height", "decodes")) == \
            inspect_image(r["body"])
    groups = {}
    for r in rows:
        if r["status"] == 200 and inspect_image(r["body"])[0] == "png" and inspect_image(r["body"])[3]:
            groups.setdefault(hashlib.md5(r["body"]).hexdigest(), []).append(r["url"])
    want = {d: sorted(u) for d, u in groups.items() if len(u) >= 2}
    got = {r["digest"]: list(r["urls"]) for r in media.duplicate_images(spark, root).collect()}
    assert got == want


def test_label_reports_are_consistent(spark, root):
    with_labels = media.posts_with_labels(spark, root)
    unlabeled = media.unlabeled_media_posts(spark, root)
    posts = media.media_posts(spark, root).count()
    assert with_labels.count() == posts
    assert unlabeled.count() == with_labels.where(F.size("labels") == 0).count()
    counts = {r["description"]: r["posts"] for r in media.label_counts(spark, root).collect()}
    assert sum(counts.values()) == with_labels.select(F.sum(F.size("labels"))).first()[0]
    profile = media.community_label_profile(spark, root).collect()
    assert sum(r["posts"] for r in profile) == sum(counts.values())


def test_fetch_latency_and_label_trend(spark, root):
    import datetime as dt
    from collections import defaultdict

    posts = media.media_posts(spark, root).collect()
    fetched_at = {r["url"]: r["fetched_at"] for r in
                  read_table(spark, root, "media_objects").dropDuplicates(["url"]).collect()}
    by_host = defaultdict(list)
    counts = defaultdict(int)
    for p in posts:
        host = p["url"].split("://", 1)[1].split("/")[0].split("?")[0].split("#")[0].split(":")[0].lower() \
            if "://" in p["url"] else None
        counts[host] += 1
        if p["url"] in fetched_at:
            stamp = fetched_at[p["url"]].replace(tzinfo=dt.timezone.utc).timestamp()
            by_host[host].append(int(stamp // 1) - p["date_iso"])
    got = {r["host"]: r for r in media.media_fetch_latency(spark, root).collect()}
    assert {h: r["posts"] for h, r in got.items()} == dict(counts)
    for host, lags in by_host.items():
        assert got[host]["fetched"] == len(lags) and got[host]["max_seconds"] == max(lags)
        v = got[host]["p50_seconds"]
        assert v in lags and sum(x < v for x in lags) <= 0.51 * len(lags)
    trend = media.community_label_trend(spark, root)
    total = media.label_counts(spark, root).agg(F.sum("posts")).first()[0]
    assert trend.agg(F.sum("posts")).first()[0] == total
    assert trend.where(F.dayofweek("week") != 2).count() == 0


def test_label_reports_brute_force(spark, root):
    import hashlib as _hashlib
    from collections import defaultdict

    posts = media.media_posts(spark, root).collect()
    stored = {}
    for r in read_table(spark, root, "media_objects").collect():
        stored.setdefault(r["url"], r)
    detector = MeanColourDetector()

    def labels_of(url):
        row = stored.get(url)
        if row is None or row["status"] != 200:
            return []
        return detector(row["body"])

    def error_of(url):
        if not url.lower().startswith(("http://", "https://")):
            return "refused"
        row = stored.get(url)
        if row is None:
            return "unreachable"
        if row["status"] is None:
            return "timeout"
        if row["status"] != 200:
            return f"http_{row['status']}"
        if not row["body"]:
            return "empty"
        return None

    want_posts = {}
    per_label = defaultdict(list)
    profile = defaultdict(int)
    labelled = defaultdict(set)
    unlabeled = {}
    reposts = defaultdict(list)
    for p in posts:
        found = labels_of(p["url"])
        want_posts[p["link"]] = (sorted(d for d, _, _ in found),
                                 max((s for _, s, _ in found), default=None))
        for d, s, t in found:
            per_label[d].append((s, t))
            profile[(p["community"], d)] += 1
            labelled[p["community"]].add(p["link"])
        error = error_of(p["url"])
        body = stored[p["url"]]["body"] if error is None else None
        if not found:
            kind, _, _, decodes = inspect_image(body)
            unlabeled[p["link"]] = error or ("not_png" if kind != "png" else
                                             "undecodable" if not decodes else "no_label")
        if error is None and inspect_image(body)[0] == "png" and inspect_image(body)[3]:
            reposts[_hashlib.md5(body).hexdigest()].append((p["community"], p["link"]))

    got = {r["link"]: (list(r["labels"]), r["top_score"])
           for r in media.posts_with_labels(spark, root).collect()}
    assert got.keys() == want_posts.keys()
    for link, (names, top) in want_posts.items():
        assert got[link][0] == names
        assert (got[link][1] is None and top is None) or abs(got[link][1] - top) < 1e-12
    counts = {r["description"]: r for r in media.label_counts(spark, root).collect()}
    assert set(counts) == set(per_label)
    for d, values in per_label.items():
        assert counts[d]["posts"] == len(values)
        assert abs(counts[d]["mean_score"] - sum(v[0] for v in values) / len(values)) < 1e-12
        assert abs(counts[d]["mean_topicality"] - sum(v[1] for v in values) / len(values)) < 1e-12
    got_profile = {(r["community"], r["description"]): (r["posts"], r["share"])
                   for r in media.community_label_profile(spark, root).collect()}
    assert got_profile == {k: (n, n / len(labelled[k[0]])) for k, n in profile.items()}
    assert {r["link"]: r["reason"] for r in media.unlabeled_media_posts(spark, root).collect()} \
        == unlabeled
    want_reposts = {d: (len(v), sorted({c for c, _ in v}), sorted(l for _, l in v))
                    for d, v in reposts.items() if len(v) >= 2}
    assert {r["digest"]: (r["posts"], list(r["communities"]), list(r["links"]))
            for r in media.image_reposts(spark, root).collect()} == want_reposts


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [0, 1, 2, 3, 4]])
def test_png_filters(kinds):
    rng = np.random.default_rng(1)
    pixels = rng.integers(0, 256, (600, 7, 3))
    padded = np.zeros((601, 8, 3), dtype=int)
    padded[1:, 1:] = pixels
    raw = b""
    for y in range(600):
        kind = kinds[y % len(kinds)]
        a, b, c = padded[y + 1, :-1], padded[y, 1:], padded[y, :-1]
        near = np.argmin([abs(b - c), abs(a - c), abs(a + b - 2 * c)], axis=0)
        guess = [0 * a, a, b, (a + b) // 2, np.choose(near, [a, b, c])][kind]
        raw += bytes([kind]) + ((pixels[y] - guess) % 256).astype(np.uint8).tobytes()
    assert (png_rgb(_raw_png(7, 600, raw)) == pixels.reshape(-1, 3)).all()


def _raw_png(width, height, raw, colour=2):
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_whole_pixel_data_decodes_whatever_it_means():
    assert inspect_image(_raw_png(1, 1, b"\x09abc")) == ("png", 1, 1, True)
    assert inspect_image(_raw_png(1, 1, b"\x00\x00", colour=3)) == ("png", 1, 1, True)
    assert inspect_image(_raw_png(1, 1, b"\x00ab")) == ("png", 1, 1, False)


def test_downloads_run_in_several_tasks(spark, small_root, tmp_path):
    log = tmp_path / "requests"
    log.mkdir()

    def fetcher():
        # Stands in for the network: notes each request and the task that made it.
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()

        def fetch(url):
            with open(log / f"{task}", "a") as lines:
                lines.write(url + "\n")
            return 200, url.encode()
        return fetch

    media.run_enrich_posts(spark, small_root, *(str(tmp_path / n) for n in ("posts", "labels", "pictures")),
                           fetcher_factory=fetcher)
    requested = [url for part in log.iterdir() for url in part.read_text().splitlines()]
    assert len(requested) == len(set(requested)) > 0 and len(list(log.iterdir())) > 1
