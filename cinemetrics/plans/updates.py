"""Jobs that bring stored tables up to date, run after run."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.functions.columns import utc_day
from cinemetrics.operators import counters
from cinemetrics.operators.current import current_rows, incomplete_rows
from cinemetrics.plans.database import Database
from cinemetrics.plans.loading import (
    LABELLED_RATING_LINES_SQL,
    MOVIES_CLUSTER,
    RATINGS_APPEND_SQL,
    RATINGS_CLUSTER,
    USERS_CLUSTER,
    store_rating_lines,
)
from cinemetrics.plans.tables import write_table
from cinemetrics.session import run_dir
from cinemetrics.sources.catalog import Tables

log = logging.getLogger(__name__)

START = "start"  # the part of the ratings that were there before the first load


def landed_in(lines: DataFrame, month: date) -> DataFrame:
    """The lines of files that landed in a calendar month (UTC); the scan skips other months."""
    start = datetime(month.year, month.month, 1, tzinfo=timezone.utc)
    end = start.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)
    return lines.where((F.col("written_at") >= F.lit(start)) & (F.col("written_at") < F.lit(end)))


def start_database(db: Database, movies: DataFrame, users: DataFrame, ratings: DataFrame) -> None:
    """Give ``db`` its first movies, users and ratings; what it has already stays as it is."""
    if not db.has("loads"):
        first = {
            "movies": db.write("movies", movies, MOVIES_CLUSTER),
            "users": db.write("users", users, USERS_CLUSTER),
            "loads": db.write("loads", db.spark.createDataFrame([], LOADS)),
        }
        db.publish(first, {"ratings": (START, db.write("ratings", ratings, RATINGS_CLUSTER))})


LOADS = (
    "month date, lines bigint, accepted bigint, rejected bigint, "
    "rating_rows bigint, user_rows bigint, movie_ratings bigint, user_ratings bigint"
)


def load_month(db: Database, month: date, lines: DataFrame) -> None:
    """Add one month's rating lines to the tables of ``db``, all of them or, if it fails, none.

    Accepted lines become a part of ``ratings`` and count in ``movies`` and ``users``; the others go
    to ``rating_rejects`` with the reason.  A user without a document gets one.  ``loads`` gets a row with
    the month's lines and the state that it left.
    """
    accepted, rejected = store_rating_lines(lines, run_dir(db.spark, "load_month"))
    by_movie = counters.rating_deltas(accepted, "movieid", with_total=True)
    by_user = counters.rating_deltas(accepted, "userid", with_total=False)
    movies = counters.increment(
        db.table("movies"), by_movie, "movieid", {"ratings": "_n", "total_rating": "_s"}, upsert=False
    )
    users = counters.increment(db.table("users"), by_user, "userid", {"ratings": "_n"}, upsert=True)
    new = {"movies": db.write("movies", movies, MOVIES_CLUSTER), "users": db.write("users", users, USERS_CLUSTER)}
    added = {
        "ratings": db.write("ratings", accepted.select("userid", "movieid", "rating", "ts"), RATINGS_CLUSTER),
        "rating_rejects": db.write("rating_rejects", rejected),
    }

    stored = {name: db.spark.read.parquet(path) for name, path in new.items()}
    n_accepted, n_rejected = accepted.count(), rejected.count()
    state = {
        "rating_rows": db.table("ratings").count() + n_accepted,
        "user_rows": stored["users"].count(),
        **{
            f"{name[:-1]}_ratings": rows.agg(F.coalesce(F.sum("ratings"), F.lit(0))).first()[0]
            for name, rows in stored.items()
        },
    }
    row = db.spark.createDataFrame([(month, n_accepted + n_rejected, n_accepted, n_rejected, *state.values())], LOADS)
    new["loads"] = db.write("loads", db.table("loads").union(row).coalesce(1))
    db.publish(new, {name: (f"{month:%Y-%m}", path) for name, path in added.items()})
    log.info("loaded %s: %d lines accepted, %d rejected", month, n_accepted, n_rejected)


def monthly_rating_loads(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Load the rating feed month by month into the tables of ``database``; one row per loaded month.

    A new database starts with the movies, users and ratings of ``root``.  Months that it has loaded
    are not loaded again, so a run after a failure, or after more files have landed, goes on where
    the last one ended.  Months count by the UTC time at which a file landed.
    """
    t, db = Tables(spark, root), Database(spark, database)
    start_database(db, t.movies(), t.users(), t.ratings())
    lines = t.rating_lines()
    landed = lines.select(F.trunc(utc_day("written_at"), "month").alias("month")).distinct()
    for (month,) in landed.join(db.table("loads"), "month", "left_anti").orderBy("month").collect():
        load_month(db, month, landed_in(lines, month))
    return db.table("loads")


def current_ratings(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """One current rating per user and movie, from stored ratings and the rating feed together.

    The result is a new version of the table ``current_ratings`` in ``database``.  Rejected lines
    and rows that lack an id or a rating are kept beside it.
    """
    t, db, out = Tables(spark, root), Database(spark, database), run_dir(spark, "current_ratings")
    accepted, _ = store_rating_lines(t.rating_lines(), out)
    bag = t.ratings().unionByName(accepted.select("userid", "movieid", "rating", "ts"))
    write_table(incomplete_rows(bag), f"{out}/incomplete")
    return db.replace("current_ratings", current_rows(bag), RATINGS_CLUSTER)


# Reference SQL (DuckDB dialect) over tables registered under their names.

# Each line counts in every document of its movie or user; a user without one gets one.
MONTHLY_RATING_LOADS_SQL = f"""
WITH l AS (
    SELECT CAST(date_trunc('month', written_at AT TIME ZONE 'UTC') AS DATE) AS month, reason, userid, movieid
    FROM ({LABELLED_RATING_LINES_SQL})
), m AS (SELECT movieid, count(*) AS docs FROM movies GROUP BY movieid),
u AS (SELECT userid, count(*) AS docs FROM users GROUP BY userid),
counted AS (
    SELECT l.*, coalesce(m.docs, 0) AS movie_docs, coalesce(u.docs, 1) AS user_docs,
        u.docs IS NULL AND reason IS NULL
            AND row_number() OVER (PARTITION BY l.userid, reason IS NULL ORDER BY month) = 1 AS new_user
    FROM l LEFT JOIN m ON l.movieid = m.movieid LEFT JOIN u ON l.userid = u.userid
), months AS (
    SELECT month, count(*) AS lines, count(*) FILTER (reason IS NULL) AS accepted,
        count(*) FILTER (reason IS NOT NULL) AS rejected, count(*) FILTER (new_user) AS new_users,
        coalesce(sum(movie_docs) FILTER (reason IS NULL), 0) AS for_movies,
        coalesce(sum(user_docs) FILTER (reason IS NULL), 0) AS for_users
    FROM counted GROUP BY month
)
SELECT month, lines, accepted, rejected,
    (SELECT count(*) FROM ratings) + sum(accepted) OVER w AS rating_rows,
    (SELECT count(*) FROM users) + sum(new_users) OVER w AS user_rows,
    (SELECT coalesce(sum(ratings), 0) FROM movies) + sum(for_movies) OVER w AS movie_ratings,
    (SELECT coalesce(sum(ratings), 0) FROM users) + sum(for_users) OVER w AS user_ratings
FROM months WINDOW w AS (ORDER BY month)
"""

CURRENT_RATINGS_SQL = f"""
SELECT userid, movieid, rating, ts, merged FROM (
    SELECT *, count(*) OVER (PARTITION BY userid, movieid) AS merged,
        row_number() OVER (PARTITION BY userid, movieid ORDER BY ts DESC NULLS LAST, rating DESC) AS place
    FROM ({RATINGS_APPEND_SQL})
    WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
) WHERE place = 1
"""
