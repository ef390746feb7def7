"""Reusable column expressions.

All are built-in Spark expressions, so they run inside whole-stage generated
code on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A like: the rating read through an integer schema (truncated toward zero)
# exceeds 3, which for doubles is the same as rating >= 4.0.
LIKE_THRESHOLD = 4.0

# An ASCII finite decimal: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  'nan' and 'inf' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def valid_rating(c: str | Column = "rating") -> Column:
    """A rating that takes part in statistics: present and not NaN."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)


def is_like(c: str | Column = "rating", min_rating: float = LIKE_THRESHOLD) -> Column:
    """A rating that counts as a like.  NaN never does (NaN >= 4 is true in Spark)."""
    x = col(c)
    return (x >= F.lit(min_rating)) & ~F.isnan(x)


def strip_one_cr(c: str | Column = "line") -> Column:
    """Remove one trailing carriage return (files written with CRLF endings)."""
    # \z is the absolute end of input, so only the very last character can go.
    return F.regexp_replace(col(c), r"\r\z", "")


def utc_day(c: str | Column = "ts") -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def utc_year(c: str | Column = "ts") -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(utc_day(c))


def dot(a: str | Column, b: str | Column, rank: int) -> Column:
    """Dot product of two fixed-length numeric arrays, written as a sum of products.

    Unrolling keeps the expression in generated code (a higher-order function
    would not be).
    """
    x, y = col(a), col(b)
    terms = [x.getItem(i).cast("double") * y.getItem(i).cast("double") for i in range(rank)]
    out = terms[0]
    for term in terms[1:]:
        out = out + term
    return out


def relative_diff(a: str | Column, b: str | Column) -> Column:
    """|a - b| relative to the larger magnitude (0 when both are 0)."""
    x, y = col(a), col(b)
    scale = F.greatest(F.abs(x), F.abs(y))
    return F.when(scale == 0, F.lit(0.0)).otherwise(F.abs(x - y) / scale)


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, projected to ``columns``.

    Written as a generator (each row yields itself or nothing) rather than a
    filter.  A filter would be pushed below the projections that compute its
    inputs, re-inlining their expensive expressions (regular expressions,
    decimal parsing) once more per reference; the generator reads the
    computed columns, so every expression still runs once per row.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
