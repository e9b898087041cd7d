"""The route from posts to classified pictures, array models and detectors that take several pictures."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from postweave.operators.images import detect_labels, thumbnail
from postweave.plans import media
from postweave.sources.tables import read_table
from tests.test_media import _png


def majority(spark, root):
    """Most frequent tag of each picture, none where two lead."""
    votes = {}
    for row in read_table(spark, root, "image_tags").collect():
        if row.tag is not None:
            votes.setdefault(row.url, Counter())[row.tag.strip().lower()] += 1
    best = {url: count.most_common(2) for url, count in votes.items()}
    return {url: top[0][0] for url, top in best.items() if len(top) == 1 or top[0][1] > top[1][1]}


def test_thumbnail_takes_nearest_pixels():
    pixels = [i * 9 % 256 for i in range(4 * 6 * 3)]
    small = thumbnail(_png(pixels, 4, 6), 2)
    assert np.allclose(small * 255, np.array(pixels).reshape(6, 4, 3)[[0, 3]][:, [0, 2]])
    assert thumbnail(b"no picture", 2) is None and thumbnail(None, 2) is None


class SizeDetector:
    """Labels pictures by their number of bytes, several in a call."""

    pictures_per_call = 4

    def __init__(self, log):
        self.log = log

    def __call__(self, pictures):
        with open(self.log, "a") as lines:
            lines.write(f"{len(pictures)}\n")
        if b"bad" in pictures:
            raise ValueError("made-up failure")
        return [[("size", float(len(p)), 1.0)] if p else [] for p in pictures]


def test_detector_takes_several_pictures(spark, tmp_path):
    log = str(tmp_path / "calls")
    rows = [(i, b"x" * i) for i in range(10)]
    labels = lambda data: {r.key: [tuple(x) for x in r.labels] for r in detect_labels(
        spark.createDataFrame(data, "key int, body binary").coalesce(1), ["key"], detector_factory=lambda: SizeDetector(log)).collect()}
    want = {i: [("size", float(i), 1.0)] if i else [] for i in range(10)}
    assert labels(rows) == want
    assert open(log).read().split() == ["4", "4", "2"]
    assert labels([*rows[:5], (5, b"bad"), *rows[6:]]) == want | {5: []}


def test_labels_of_single_and_several_pictures_agree(spark, small_root):
    from postweave.operators.images import MeanColourDetector

    class Several(MeanColourDetector):
        pictures_per_call = 7

        def __call__(self, pictures):
            one = super().__call__
            return [one(p) for p in pictures]

    key = F.struct("url", "description")
    rows = [sorted(map(tuple, media.label_media(spark, small_root, d).orderBy(key).collect())) for d in (MeanColourDetector, Several)]
    assert rows[0] == rows[1] != []
