"""What the text operators mean by a word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space and \t \n \v \f \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_array(text: Column | str) -> Column:
    """The words of a text in order; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))
