"""Text normalisation used by the silver layer.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation except ``title_case``, whose higher-order ``transform`` is
interpreted per row; it is applied to one short column only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters or decimal digits in any script.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing space characters only; tabs and newlines stay."""
    return F.trim(col)


def clean_code(col: Column, case: str = "lower") -> Column:
    """Trim spaces and fold the case of a category or code."""
    trimmed = trim_spaces(col)
    return F.lower(trimmed) if case == "lower" else F.upper(trimmed)


def title_case(col: Column) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Any character that is not a letter or digit ends a word, so
    ``mary-jane o'NEIL`` becomes ``Mary-Jane O'Neil``. Spark's ``initcap``
    only breaks words at spaces, hence the split into words and gaps.
    """
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def flatten_lines(col: Column) -> Column:
    """Replace every line feed with a comma and a space; other characters stay."""
    return F.replace(col, F.lit("\n"), F.lit(", "))
