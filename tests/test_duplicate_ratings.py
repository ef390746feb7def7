"""Repeated ratings of a movie by a user: both ways of counting them, and how often ratings are shuffled."""

from __future__ import annotations

import datetime as dt
import re

from conftest import bag

from cinemetrics import schemas
from cinemetrics.operators import audits

EARLY, LATE = (dt.datetime(2011, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))
NAN = float("nan")
ROWS = [
    (1, 1, 4.0, EARLY), (1, 1, 4.0, EARLY), (1, 1, 4.0, LATE), (1, 1, 2.0, LATE),
    (1, 2, 4.0, EARLY),
    (2, 1, None, EARLY), (2, 1, None, EARLY), (2, 1, 3.0, None),
    (2, 2, None, None), (2, 2, None, None),
    (3, 1, 0.0, EARLY), (3, 1, -0.0, EARLY), (3, 1, NAN, EARLY), (3, 1, NAN, EARLY),
    (None, 1, 4.0, EARLY), (None, 1, 4.0, EARLY), (1, None, 4.0, EARLY), (1, None, 4.0, EARLY),
]
REPEATED = [
    (1, 1, 4, 1, 2, EARLY, LATE),
    (2, 1, 3, 1, 1, EARLY, EARLY),
    (2, 2, 2, 1, 0, None, None),
    (3, 1, 4, 2, 2, EARLY, EARLY),
]


def test_light_and_heavy_pairs_are_counted_alike(spark):
    ratings = spark.createDataFrame(ROWS, schemas.RATINGS)
    expected = bag(spark.createDataFrame(REPEATED, audits.duplicate_ratings(ratings).schema).collect())
    for heavy in (100, 4, 1):  # no pair is heavy, two are, all are
        assert bag(audits.duplicate_ratings(ratings, heavy).collect()) == expected


def test_no_ratings(spark):
    assert audits.duplicate_ratings(spark.createDataFrame([], schemas.RATINGS)).collect() == []


def test_ratings_are_shuffled_and_sorted_once(spark):
    found = audits.duplicate_ratings(spark.createDataFrame(ROWS, schemas.RATINGS))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1
