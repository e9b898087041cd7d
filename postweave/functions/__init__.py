"""Column expressions shared by the jobs. All run inside whole-stage codegen; none is a UDF."""

from postweave.functions.columns import (
    blank_trimmed, bare_community, day_of, epoch_seconds, hour_of, is_image_url, media_key,
    moment, post_id, post_summary, post_to_json, preview_url, representable, safe_filename, url_host, utc_text,
)

__all__ = [
    "blank_trimmed", "bare_community", "day_of", "epoch_seconds", "hour_of", "is_image_url",
    "media_key", "moment", "post_id", "post_summary", "post_to_json", "preview_url", "representable",
    "safe_filename", "url_host", "utc_text",
]
