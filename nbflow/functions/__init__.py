"""Column expressions shared by the operators; all are built-in Spark SQL."""

from nbflow.functions.text import (
    BOM,
    LINE_BREAK,
    TOKEN_PATTERN,
    decode_body,
    doc_name_of,
    is_hidden_name,
    label_of,
    line_array,
    path_segment,
    token_array,
)
from nbflow.functions.metrics import f1_score, nan_ratio
from nbflow.functions.time import month_start_utc, utc_date, utc_hour_start

__all__ = [
    "BOM",
    "LINE_BREAK",
    "TOKEN_PATTERN",
    "decode_body",
    "doc_name_of",
    "f1_score",
    "is_hidden_name",
    "label_of",
    "line_array",
    "month_start_utc",
    "nan_ratio",
    "path_segment",
    "token_array",
    "utc_date",
    "utc_hour_start",
]
