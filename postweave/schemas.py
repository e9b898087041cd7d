"""Schemas of the landed tables and of the typed outputs.

Readers always pass these explicitly; nothing is inferred.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PREVIEW = _struct(("images", ArrayType(_struct(
    ("source", _struct(("url", StringType()), ("width", LongType()), ("height", LongType()))),
    ("id", StringType()),
))))

SUBMISSIONS = _struct(
    ("submission_id", LongType()),
    ("crawled_at", TimestampType()),
    ("community_name_prefixed", StringType()),
    ("title", StringType()),
    ("author", _struct(("name", StringType()))),
    ("ups", LongType()),
    ("created", DoubleType()),
    ("permalink", StringType()),
    ("num_comments", LongType()),
    ("pinned", BooleanType()),
    ("is_self", BooleanType()),
    ("selftext", StringType()),
    ("url", StringType()),
    ("preview", PREVIEW),
    ("media", StringType()),
)

COMMUNITIES = _struct(
    ("community_id", LongType()),
    ("name", StringType()),
    ("name_prefixed", StringType()),
    ("title", StringType()),
    ("subscribers", LongType()),
    ("over_18", BooleanType()),
    ("created_utc", TimestampType()),
    ("crawl_rank", LongType()),
)

POST_LINES = _struct(("file_name", StringType()), ("line_no", LongType()), ("value", StringType()))

POST_MESSAGES = _struct(("message_id", LongType()), ("publish_time", TimestampType()),
                        ("value", StringType()))

MEDIA_OBJECTS = _struct(
    ("url", StringType()),
    ("status", LongType()),
    ("content_type", StringType()),
    ("body", BinaryType()),
    ("fetched_at", TimestampType()),
)

IMAGE_TAGS = _struct(
    ("tag_id", LongType()),
    ("url", StringType()),
    ("tag", StringType()),
    ("annotator", StringType()),
    ("tagged_at", TimestampType()),
)

TABLES = {
    "submissions": SUBMISSIONS,
    "communities": COMMUNITIES,
    "post_lines": POST_LINES,
    "post_messages": POST_MESSAGES,
    "relay_messages": POST_MESSAGES,
    "media_objects": MEDIA_OBJECTS,
    "image_tags": IMAGE_TAGS,
}

# The ten-field post record, in the posts table's column order.
POST_FIELDS = ["date_iso", "author", "type", "title", "community", "content", "link",
               "num_comments", "upvotes", "id"]
POST_INT_FIELDS = ["date_iso", "num_comments", "upvotes"]
POST = StructType([StructField(name, LongType() if name in POST_INT_FIELDS else StringType(), True)
                   for name in POST_FIELDS])

IMAGE_LABEL = _struct(("id", StringType()), ("community", StringType()),
                      ("description", StringType()), ("score", DoubleType()),
                      ("topicality", DoubleType()))

LABEL = _struct(("description", StringType()), ("score", DoubleType()), ("topicality", DoubleType()))
