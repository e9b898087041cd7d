"""Routing of parsed posts between the posts branch and the image branch of the batch job.

``self`` and ``link`` posts go to the posts branch only, ``extMedia`` posts to both (their picture
is the content URL), and every other type, null included, is dropped; type names are matched
exactly. ``question`` posts can be kept on request, as the streaming path keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postweave.schemas import POST_FIELDS

ROUTED_TYPES = ("self", "link", "extMedia")


def route_posts(posts: DataFrame, keep_questions: bool = False) -> DataFrame:
    """``struct<post, image>`` envelopes: image is the content of extMedia posts, else null."""
    types = ROUTED_TYPES + (("question",) if keep_questions else ())
    return posts.where(F.col("type").isin(*types)).select(
        F.struct(*POST_FIELDS).alias("post"),
        F.when(F.col("type") == "extMedia", F.col("content")).alias("image"))


def filter_images(routed: DataFrame) -> DataFrame:
    """Envelopes that carry an image (an empty string counts)."""
    return routed.where(F.col("image").isNotNull())


def unwrap_posts(routed: DataFrame) -> DataFrame:
    """The post record of every envelope, media posts included."""
    return routed.select("post.*")


def filter_media_posts(posts: DataFrame) -> DataFrame:
    """Posts of type extMedia."""
    return posts.where(F.col("type") == "extMedia")
