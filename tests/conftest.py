from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from cinemetrics.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "cinemetrics-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="cinemetrics-warehouse-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their checkpoint folder; a cluster names a shared one.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinemetrics-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    """Rows as a multiset of normalized tuples."""
    return Counter(tuple(norm(x) for x in r) for r in rows)


# A small hand-made catalogue and rating set.  Movie 40 has no ratings,
# movie 99 has one rating and no catalogue document, 3.5 sits on the like
# boundary.
HAND_MOVIES = [
    ("a10", 10, "Harbor Lights", 1994, ["Drama", "Comedy"], None, None, None),
    ("a20", 20, "Nuit (Night)", 2001, ["Drama"], 7, 30.0, None),
    ("a30", 30, "Orbit (1984)", 1999, ["Sci-Fi", "Drama"], None, None, None),
    ("a40", 40, "Café:: Encore", 2005, ["(no genres listed)"], None, None, (1.0, 1.0, 0.0, 1, 1.0)),
]

HAND_RATINGS = [
    (1, 10, 5.0, 1000000000),
    (1, 20, 4.0, 1000000060),
    (1, 30, 3.5, 1000000120),
    (2, 10, 4.5, 1000000180),
    (2, 20, 4.0, 1000000240),
    (3, 10, 4.0, 1000000300),
    (3, 30, 5.0, 1000000360),
    (4, 10, 1.0, 1000000420),
    (4, 20, 3.0, 1000000480),
    (4, 99, 2.0, 1000000540),
]


def hand_ratings_df(spark, rows=HAND_RATINGS):
    from cinemetrics import schemas

    data = [
        (u, m, r, dt.datetime.fromtimestamp(t, dt.timezone.utc) if t is not None else None) for u, m, r, t in rows
    ]
    return spark.createDataFrame(data, schemas.RATINGS)


def hand_movies_df(spark, rows=HAND_MOVIES):
    from cinemetrics import schemas

    return spark.createDataFrame(rows, schemas.MOVIES)


@pytest.fixture()
def hand_ratings(spark):
    return hand_ratings_df(spark)


@pytest.fixture()
def hand_movies(spark):
    return hand_movies_df(spark)
