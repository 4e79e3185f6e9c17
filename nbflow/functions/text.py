"""Text and path expressions.

A document is a bag of tokens. Tokens are maximal runs of characters other
than the six ASCII white-space characters below; nothing is case-folded or
normalised, so ``Apple`` and ``apple`` (or composed and decomposed accents)
stay different tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, LF, CR, form feed and vertical tab.
TOKEN_PATTERN = r"[^ \t\n\r\f\x0B]+"
# Line ends: CRLF, a lone CR or LF.
LINE_BREAK = r"\r\n|\r|\n"
# UTF-8 byte order mark, dropped once from the start of a body.
BOM = "﻿"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_body(body: Column | str) -> Column:
    """Decode raw bytes as UTF-8, replacing invalid sequences with U+FFFD
    and dropping one leading byte order mark. NULL stays NULL."""
    text = F.make_valid_utf8(_col(body).cast("string"))
    return F.when(F.startswith(text, F.lit(BOM)), F.substr(text, F.lit(2))).otherwise(text)


def token_array(text: Column | str) -> Column:
    """All token occurrences of ``text`` in order, repeats kept; [] for NULL."""
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def line_array(text: Column | str) -> Column:
    """Lines of ``text`` without their line ends.

    A final line without a line end counts, a final line end adds no empty
    line, and an empty text has no lines."""
    parts = F.split(_col(text), LINE_BREAK, -1)
    n = F.size(parts)
    trimmed = F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
    return F.when(_col(text).isNull() | (_col(text) == F.lit("")), F.array().cast("array<string>")).otherwise(
        trimmed
    )


def path_segment(path: Column | str, index: int) -> Column:
    """Segment ``index`` of a '/'-separated path (1-based after the root;
    negative counts from the end). NULL when absent."""
    parts = F.split(_col(path), "/", -1)
    if index > 0:
        # A leading '/' makes the first split element empty.
        return F.try_element_at(parts, F.lit(index + 1))
    return F.try_element_at(parts, F.lit(index))


def label_of(path: Column | str) -> Column:
    """Class label: the name of the file's parent directory, verbatim."""
    return path_segment(path, -2)


def doc_name_of(path: Column | str) -> Column:
    """Document name: the last path segment, verbatim."""
    return path_segment(path, -1)


def is_hidden_name(name: Column | str) -> Column:
    """Files whose name starts with '_' or '.' are bookkeeping, not data."""
    n = _col(name)
    return F.startswith(n, F.lit("_")) | F.startswith(n, F.lit("."))
