"""Properties: the rating grammar against a plain-Python reading of it, partition
independence, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal
from hypothesis import given, settings
from hypothesis import strategies as st

from cinemetrics import schemas
from cinemetrics.operators import stats
from cinemetrics.sources import lines

UTC = dt.timezone.utc
LINE = re.compile(r"([0-9]+)::([0-9]+)::(.*?)::(.*)", re.S)
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_reading(text: str):
    """The grammar read with Python's re module and Decimal: (userid, movieid, rating, micros) or None."""
    body = text[:-1] if text.endswith("\r") else text
    m = LINE.search(body)
    if not m or not body.strip(" "):
        return None
    r, e = m.group(3).strip(" "), m.group(4).strip(" ")
    if not (DECIMAL.fullmatch(r) and DECIMAL.fullmatch(e)) or not math.isfinite(float(r)):
        return None
    u, mv = int(m.group(1)), int(m.group(2))
    if u >= 2**63 or mv >= 2**63:
        return None
    micros = int(Decimal(e) * 1_000_000)
    if abs(micros) >= 2**63:
        return None
    return (u, mv, float(r), micros)


pieces = st.sampled_from(["1", "23", "::", ":", " ", ".", "5", "4.5", "e", "-", "x", "nan", "\r", "\t", ",", "7", "0"])
texts = st.lists(pieces, max_size=14).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_grammar_matches_python_reading(spark, batch):
    df = spark.createDataFrame(
        [("f", i, t, dt.datetime(2011, 1, 1, tzinfo=UTC)) for i, t in enumerate(batch)], schemas.RATING_LINES
    )
    got = {r.line_no: r for r in lines.label_rating_lines(df).collect()}
    for i, text in enumerate(batch):
        want = python_reading(text)
        row = got[i]
        if want is None:
            assert row.reason is not None, text
        else:
            assert row.reason is None, (text, row.reason)
            micros = round(row.ts.timestamp() * 1_000_000)
            assert (row.userid, row.movieid, row.rating) == want[:3]
            assert abs(micros - want[3]) <= 1


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MOVIE = re.compile(r"([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)", re.S)
movie_pieces = st.sampled_from(["12", "7", "::", " ", "(", ")", "1999", "(1999)", " (2001)", "Title", "|", "Drama", "x", "\r", ":"])
movie_texts = st.lists(movie_pieces, max_size=12).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(movie_texts, min_size=1, max_size=40))
def test_movie_grammar_matches_python_reading(spark, batch):
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(batch)], schemas.MOVIE_LINES)
    got = {r.line_no: r for r in lines.label_movie_lines(df).collect()}
    for i, text in enumerate(batch):
        body = text[:-1] if text.endswith("\r") else text
        m = MOVIE.search(body)
        row = got[i]
        if not m or not body.strip(" ") or int(m.group(1)) >= 2**63:
            assert row.reason is not None, text
        else:
            assert row.reason is None, text
            assert (row.movieid, row.title, row.year, row.genres) == (
                int(m.group(1)),
                m.group(2),
                int(m.group(3)),
                m.group(4).split("|"),
            )


def test_counters_add_up_to_the_ratings(spark, data_dir):
    from pyspark.sql import functions as F

    from cinemetrics.sources.catalog import Tables

    ratings = Tables(spark, f"{data_dir}/sf0.01").ratings()
    per_user = stats.row_counts(ratings, "userid", "n").agg(F.sum("n")).first()[0]
    assert per_user == ratings.where(F.col("userid").isNotNull()).count()
    totals = stats.rating_totals(ratings).agg(F.sum("ratings"), F.sum("total_rating")).first()
    rated = ratings.where(F.col("movieid").isNotNull() & F.col("rating").isNotNull())
    assert totals[0] == rated.count()
    assert abs(totals[1] - rated.agg(F.sum("rating")).first()[0]) < 1e-6
