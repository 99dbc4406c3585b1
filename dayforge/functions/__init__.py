"""Column functions: each takes and returns a Spark ``Column`` and runs on whole tables."""

from dayforge.functions.ids import content_hash_id, surrogate_user_id
from dayforge.functions.parse import classify_retweet, parse_count, parse_flag
from dayforge.functions.quality import dq_score_from_counts, non_null_cells
from dayforge.functions.text import classify_hn_type, clean_html, html_unescape, pick_content_text, strip_ws
from dayforge.functions.time import date_parts, day_epoch_bounds, epoch_to_date, epoch_to_iso, parse_datetime

__all__ = [
    "classify_hn_type",
    "classify_retweet",
    "clean_html",
    "content_hash_id",
    "date_parts",
    "day_epoch_bounds",
    "dq_score_from_counts",
    "epoch_to_date",
    "epoch_to_iso",
    "html_unescape",
    "non_null_cells",
    "parse_count",
    "parse_datetime",
    "parse_flag",
    "pick_content_text",
    "strip_ws",
    "surrogate_user_id",
]
