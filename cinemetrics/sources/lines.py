"""The two raw text grammars: catalogue lines and rating lines.

Each parser makes one pass over the lines and labels every line either with
its typed fields or with a reject reason, so accepted rows and the
quarantine table always partition the input.  Everything is a built-in
expression (regular expressions run in the JVM); there is no Python UDF.

Rating line:  ``userid::movieid::rating::epoch_seconds``
Movie line:   ``movieid::title (year)::genre|genre|...``

Both patterns are unanchored: text before the first id (junk, spaces, a
byte-order mark) is skipped, and the match starts at the leftmost position
where it fits.  One trailing carriage return is removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.functions.columns import DECIMAL_PATTERN, keep_where, strip_one_cr

# userid '::' movieid '::' rating up to the next '::' '::' rest of line.
RATING_LINE_PATTERN = r"(?s)([0-9]+)::([0-9]+)::(.*?)::(.*)"

# movieid '::' shortest title ' (' four-digit year ')::' non-empty genre list.
MOVIE_LINE_PATTERN = r"(?s)([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)"

MICROS_PER_SECOND = 1_000_000


def _epoch_to_micros(text):
    """Exact epoch seconds (decimal text) to microseconds, truncated toward zero.

    The text is parsed as a decimal, never a double, so a fraction such as
    .642 is kept exactly.  Whole seconds and the fraction are converted
    separately to stay within decimal precision.  NULL when out of range.
    """
    dec = text.try_cast("decimal(38,18)")
    whole = dec.try_cast("bigint")
    frac = (dec - whole.cast("decimal(38,18)")).cast("decimal(19,18)")
    frac_micros = (frac * F.lit(MICROS_PER_SECOND).cast("decimal(7,0)")).cast("bigint")
    return F.try_add(F.try_multiply(whole, F.lit(MICROS_PER_SECOND).cast("bigint")), frac_micros)


def label_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed rating fields and a ``reason`` (NULL when accepted).

    Input columns: path, line_no, line (plus anything else, carried along).
    The work is split into projections that each read the previous one's
    columns (match, then typed fields, then the reason), so every regular
    expression runs once per line rather than once per output column.
    """
    body = strip_one_cr("line")
    carried = [F.col(c) for c in lines.columns]
    texts = lines.select(
        *carried,
        F.regexp_like(body, F.lit(RATING_LINE_PATTERN)).alias("_matched"),
        F.trim(body).alias("_trimmed"),
        *[F.regexp_extract(body, RATING_LINE_PATTERN, i).alias(f"_g{i}") for i in range(1, 5)],
    )
    typed = texts.select(
        *carried,
        "_matched",
        (F.col("_trimmed") == "").alias("_blank"),
        F.col("_g1").try_cast("bigint").alias("_userid"),
        F.col("_g2").try_cast("bigint").alias("_movieid"),
        F.regexp_like(F.trim("_g3"), F.lit(DECIMAL_PATTERN)).alias("_r_ok"),
        F.trim("_g3").try_cast("double").alias("_rating"),
        F.regexp_like(F.trim("_g4"), F.lit(DECIMAL_PATTERN)).alias("_e_ok"),
        _epoch_to_micros(F.trim("_g4")).alias("_micros"),
    )
    r = F.col("_rating")
    r_finite = F.col("_r_ok") & r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_matched"), F.lit("grammar"))
        .when(F.col("_userid").isNull() | F.col("_movieid").isNull(), F.lit("id_range"))
        .when(~r_finite, F.lit("rating"))
        .when(~F.col("_e_ok"), F.lit("epoch"))
        .when(F.col("_micros").isNull(), F.lit("epoch_range"))
    )
    labelled = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return labelled.select(
        *carried,
        "reason",
        F.when(ok, F.col("_userid")).alias("userid"),
        F.when(ok, F.col("_movieid")).alias("movieid"),
        F.when(ok, F.col("_rating")).alias("rating"),
        F.when(ok, F.timestamp_micros("_micros")).alias("ts"),
    )


def accepted_ratings(labelled: DataFrame) -> DataFrame:
    """The typed rows of accepted rating lines, with provenance."""
    return keep_where(labelled, F.col("reason").isNull(), ["path", "line_no", "userid", "movieid", "rating", "ts"])


def rejected_lines(labelled: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with their reason (the quarantine table)."""
    return keep_where(labelled, F.col("reason").isNotNull(), ["path", "line_no", "line", "reason"])


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed ratings, rejected lines) of a rating-line table."""
    labelled = label_rating_lines(lines)
    return accepted_ratings(labelled), rejected_lines(labelled)


def label_movie_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed movie fields and a ``reason`` (NULL when accepted)."""
    body = strip_one_cr("line")
    carried = [F.col(c) for c in lines.columns]
    texts = lines.select(
        *carried,
        F.regexp_like(body, F.lit(MOVIE_LINE_PATTERN)).alias("_matched"),
        (F.trim(body) == "").alias("_blank"),
        *[F.regexp_extract(body, MOVIE_LINE_PATTERN, i).alias(f"_g{i}") for i in range(1, 5)],
    )
    typed = texts.select("*", F.col("_g1").try_cast("bigint").alias("_movieid"))
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_matched"), F.lit("grammar"))
        .when(F.col("_movieid").isNull(), F.lit("id_range"))
    )
    labelled = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return labelled.select(
        *carried,
        "reason",
        F.when(ok, F.col("_movieid")).alias("movieid"),
        F.when(ok, F.col("_g2")).alias("title"),
        F.when(ok, F.col("_g3").cast("int")).alias("year"),
        # split's separator is a regex; limit -1 keeps empty strings from
        # doubled or trailing pipes.
        F.when(ok, F.split(F.col("_g4"), r"\|", -1)).alias("genres"),
    )


def accepted_movies(labelled: DataFrame) -> DataFrame:
    return keep_where(labelled, F.col("reason").isNull(), ["path", "line_no", "movieid", "title", "year", "genres"])


def parse_movie_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed movies, rejected lines) of a movie-line table."""
    labelled = label_movie_lines(lines)
    return accepted_movies(labelled), rejected_lines(labelled)
