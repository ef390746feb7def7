"""Loading jobs: parse the raw feeds, keep counters, append new ratings.

Each job takes the Spark session and the data root holding the stored
tables, writes its tables into a fresh run folder inside the shared folder
(``spark.checkpoint.dir``) and returns the stored result.  Jobs whose result
the next run builds on also take the folder to write to.  Loading never
loses rows to batching: every accepted line is written and every other line
goes to a quarantine table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics import schemas
from cinemetrics.operators import counters, genres, stats
from cinemetrics.plans.tables import append_location, read_locations, write_and_read, write_table
from cinemetrics.session import run_dir
from cinemetrics.sources import lines
from cinemetrics.sources.catalog import Tables
from cinemetrics.sources.text_files import read_text_lines

log = logging.getLogger(__name__)

RATINGS_CLUSTER = ("userid", "movieid")
MOVIES_CLUSTER = ("movieid",)
USERS_CLUSTER = ("userid",)
GENRES_CLUSTER = ("name",)


def store_parsed_lines(labelled: DataFrame, out: str, typed: list[str]) -> tuple[DataFrame, DataFrame]:
    """Write labelled lines once, split into an accepted and a rejected partition.

    ``out`` holds ``status=accepted`` (the typed columns) and
    ``status=rejected`` (the quarantine: path, line_no, line, reason).  One
    pass parses every line; both partitions are returned as stored, each read
    by partition pruning (a status without rows reads as empty).
    """
    accepted = F.col("reason").isNull()
    shaped = labelled.select(
        "path",
        "line_no",
        F.when(~accepted, F.col("line")).alias("line"),
        "reason",
        *[c for c in typed if c not in ("path", "line_no")],
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    shaped.write.mode("errorifexists").partitionBy("status").parquet(out)
    stored = labelled.sparkSession.read.schema(shaped.schema).parquet(out)
    typed_rows = stored.where(F.col("status") == "accepted").select(*typed)
    rejected = stored.where(F.col("status") == "rejected").select("path", "line_no", "line", "reason")
    return typed_rows, rejected


def store_rating_lines(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse rating lines once; store accepted ratings and the quarantine under ``out``/rating_lines."""
    typed = ["path", "line_no", "userid", "movieid", "rating", "ts"]
    return store_parsed_lines(lines.label_rating_lines(raw), f"{out}/rating_lines", typed)


def store_movie_lines(raw: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Parse catalogue lines once; store accepted movies and the quarantine under ``out``/movie_lines."""
    typed = ["path", "line_no", "movieid", "title", "year", "genres"]
    return store_parsed_lines(lines.label_movie_lines(raw), f"{out}/movie_lines", typed)


def ingest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every accepted rating line, with provenance (path, line_no)."""
    accepted, _ = store_rating_lines(Tables(spark, root).rating_lines(), run_dir(spark, "ingest_ratings"))
    return accepted


def rating_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines the grammar rejects, unchanged, with a reason label (the quarantine)."""
    _, rejected = store_rating_lines(Tables(spark, root).rating_lines(), run_dir(spark, "rating_rejects"))
    return rejected


def ingest_movies(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalogue rows of every accepted movie line."""
    accepted, _ = store_movie_lines(Tables(spark, root).movie_lines(), run_dir(spark, "ingest_movies"))
    return accepted


def movie_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines the grammar rejects, unchanged, with a reason label (the quarantine)."""
    _, rejected = store_movie_lines(Tables(spark, root).movie_lines(), run_dir(spark, "movie_rejects"))
    return rejected


def load_catalog_and_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole loader over the line tables of ``root``: catalogue, ratings, counters, users, genres.

    Returns the loaded catalogue: one row per accepted movie line with
    ``ratings`` and ``total_rating`` from the accepted rating lines (NULL
    when none).  The tables go to the folder ``out``; if it holds them already,
    the job fails and changes nothing.  See ``load_lines``.
    """
    t = Tables(spark, root)
    return load_lines(t.movie_lines(), t.rating_lines(), out or run_dir(spark, "load_catalog_and_ratings"))


def load_text_files(spark: SparkSession, movie_files: str, rating_files: str) -> DataFrame:
    """The whole loader over raw text files (``movieid::title (year)::genres`` and rating lines)."""
    return load_lines(
        read_text_lines(spark, movie_files), read_text_lines(spark, rating_files), run_dir(spark, "load_text_files")
    )


def load_lines(movie_lines: DataFrame, rating_lines: DataFrame, out: str) -> DataFrame:
    """Load catalogue and rating lines into ``out``.

    Parses each feed once into its accepted and quarantine partitions, then
    writes ratings (clustered by user and movie), users (by user), the
    catalogue with its counters (by movie) and genres (by name); fails if a
    target table already exists.  Every accepted line loads; nothing is lost
    to batching.  Ratings of movies without a catalogue line count for
    their user but create no movie.
    """
    spark = movie_lines.sparkSession
    parsed_ratings, _ = store_rating_lines(rating_lines, out)
    write_table(
        parsed_ratings.select("userid", "movieid", "rating", "ts"), f"{out}/ratings", cluster_by=RATINGS_CLUSTER
    )
    ratings = spark.read.schema(schemas.RATINGS).parquet(f"{out}/ratings")

    parsed_movies, _ = store_movie_lines(movie_lines, out)
    parsed = parsed_movies.select("movieid", "title", "year", "genres")

    # Movie counters do not create movies: a left join keeps only catalogue rows.
    totals = stats.rating_totals(ratings)
    catalogue = parsed.join(totals, "movieid", "left").select(
        "movieid", "title", "year", "genres", "ratings", "total_rating"
    )
    movies = write_and_read(catalogue, f"{out}/movies", cluster_by=MOVIES_CLUSTER)

    write_table(stats.row_counts(ratings, "userid", "ratings"), f"{out}/users", cluster_by=USERS_CLUSTER)
    write_table(genres.genre_counts(movies), f"{out}/genres", cluster_by=GENRES_CLUSTER)
    log.info("loaded catalogue and ratings into %s", out)
    return movies


def appended_ratings(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The rating table after appending the accepted lines of the rating feed.

    The stored table is not copied: the accepted lines are written as a new
    location of the table, and the result is one scan over both locations.
    """
    t = Tables(spark, root)
    parsed, _ = store_rating_lines(t.rating_lines(), out)
    appended = append_location(parsed.select("userid", "movieid", "rating", "ts"), f"{out}/ratings")
    return read_locations(spark, [t.path("ratings"), appended], schemas.RATINGS)


def ratings_append(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Stored ratings plus one row per accepted rating line; nothing deduplicated.

    ``table`` is the folder of a rating table that takes the new rows, so that later readers see
    them.  Without it the table in ``root`` stays as it is, and only the result has the new rows.
    """
    work = run_dir(spark, "ratings_append")
    if table is None:
        return appended_ratings(spark, root, work)
    parsed, _ = store_rating_lines(Tables(spark, root).rating_lines(), work)
    write_table(parsed.select("userid", "movieid", "rating", "ts"), table, mode="append")
    return spark.read.schema(schemas.RATINGS).parquet(table)


def movie_counters(
    spark: SparkSession, root: str, before: str | None = None, out: str | None = None
) -> DataFrame:
    """Movie documents with counters incremented by the accepted rating lines.

    Lines of movies without a document are ignored (no upsert).  Writes the
    whole updated catalogue as a new version into the folder ``out``.  A later
    run that names this folder as ``before`` goes on from its counters.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "movie_counters")
    movies = spark.read.parquet(f"{before}/movies") if before else t.movies()
    new = lines.accepted_ratings(lines.label_rating_lines(t.rating_lines()))
    deltas = counters.rating_deltas(new, "movieid", with_total=True)
    updated = counters.increment(
        movies, deltas, "movieid", {"ratings": "_n", "total_rating": "_s"}, upsert=False
    )
    stored = write_and_read(updated, f"{out}/movies", cluster_by=MOVIES_CLUSTER)
    return stored.select("_id", "movieid", "ratings", "total_rating")


def user_counters(
    spark: SparkSession, root: str, before: str | None = None, out: str | None = None
) -> DataFrame:
    """User documents with counters incremented by the accepted rating lines.

    Users seen for the first time are inserted with ``_id`` NULL (upsert).
    ``before`` and ``out`` work as in ``movie_counters``.
    """
    t = Tables(spark, root)
    out = out or run_dir(spark, "user_counters")
    users = spark.read.parquet(f"{before}/users") if before else t.users()
    new = lines.accepted_ratings(lines.label_rating_lines(t.rating_lines()))
    deltas = counters.rating_deltas(new, "userid", with_total=False)
    updated = counters.increment(users, deltas, "userid", {"ratings": "_n"}, upsert=True)
    return write_and_read(updated, f"{out}/users", cluster_by=USERS_CLUSTER)


def user_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the user collection from ratings: one row per rating user with its row count."""
    users = stats.row_counts(Tables(spark, root).ratings(), "userid", "ratings")
    return write_and_read(users, f"{run_dir(spark, 'user_rating_counts')}/users", cluster_by=USERS_CLUSTER)


def movie_rating_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and rating sum per movie, as the loader's counters define them."""
    return stats.rating_totals(Tables(spark, root).ratings())


# Reference SQL (DuckDB dialect) over tables registered under their names.
# Tests compare each job with the statement of the same name.

# Every rating line with its typed fields and reject reason (NULL when accepted).
LABELLED_RATING_LINES_SQL = r"""
WITH body AS (
    SELECT path, line_no, line, written_at, regexp_replace(line, '\r$', '') AS body
    FROM rating_lines
), fields AS (
    SELECT *,
        regexp_matches(body, '(?s)([0-9]+)::([0-9]+)::(.*?)::(.*)') AS matched,
        try_cast(regexp_extract(body, '(?s)([0-9]+)::([0-9]+)::(.*?)::(.*)', 1) AS BIGINT) AS uid,
        try_cast(regexp_extract(body, '(?s)([0-9]+)::([0-9]+)::(.*?)::(.*)', 2) AS BIGINT) AS mid,
        trim(regexp_extract(body, '(?s)([0-9]+)::([0-9]+)::(.*?)::(.*)', 3)) AS r_txt,
        trim(regexp_extract(body, '(?s)([0-9]+)::([0-9]+)::(.*?)::(.*)', 4)) AS e_txt
    FROM body
), typed AS (
    SELECT *,
        regexp_full_match(r_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(r_txt AS DOUBLE)) AS r_ok,
        regexp_full_match(e_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS e_ok,
        try_cast(trunc(try_cast(e_txt AS DECIMAL(38, 6)) * 1000000) AS BIGINT) AS micros
    FROM fields
), labelled AS (
    SELECT *,
        CASE WHEN trim(body) = '' THEN 'blank'
             WHEN NOT matched THEN 'grammar'
             WHEN uid IS NULL OR mid IS NULL THEN 'id_range'
             WHEN NOT coalesce(r_ok, false) THEN 'rating'
             WHEN NOT e_ok THEN 'epoch'
             WHEN micros IS NULL THEN 'epoch_range'
        END AS reason
    FROM typed
)
SELECT path, line_no, line, written_at, reason,
    CASE WHEN reason IS NULL THEN uid END AS userid,
    CASE WHEN reason IS NULL THEN mid END AS movieid,
    CASE WHEN reason IS NULL THEN try_cast(r_txt AS DOUBLE) END AS rating,
    CASE WHEN reason IS NULL THEN make_timestamp(micros) AT TIME ZONE 'UTC' END AS ts
FROM labelled
"""

# Every catalogue line with its typed fields and reject reason.
LABELLED_MOVIE_LINES_SQL = r"""
WITH body AS (
    SELECT path, line_no, line, regexp_replace(line, '\r$', '') AS body FROM movie_lines
), fields AS (
    SELECT *,
        regexp_matches(body, '(?s)([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)') AS matched,
        try_cast(regexp_extract(body, '(?s)([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)', 1) AS BIGINT) AS mid,
        regexp_extract(body, '(?s)([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)', 2) AS t,
        regexp_extract(body, '(?s)([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)', 3) AS y,
        regexp_extract(body, '(?s)([0-9]+)::(.+?) \(([0-9]{4})\)::(.+)', 4) AS g
    FROM body
), labelled AS (
    SELECT *,
        CASE WHEN trim(body) = '' THEN 'blank'
             WHEN NOT matched THEN 'grammar'
             WHEN mid IS NULL THEN 'id_range'
        END AS reason
    FROM fields
)
SELECT path, line_no, line, reason,
    CASE WHEN reason IS NULL THEN mid END AS movieid,
    CASE WHEN reason IS NULL THEN t END AS title,
    CASE WHEN reason IS NULL THEN CAST(y AS INTEGER) END AS year,
    CASE WHEN reason IS NULL THEN string_split(g, '|') END AS genres
FROM labelled
"""

ACCEPTED_RATING_LINES_SQL = f"""
SELECT path, line_no, userid, movieid, rating, ts
FROM ({LABELLED_RATING_LINES_SQL}) WHERE reason IS NULL
"""

INGEST_RATINGS_SQL = ACCEPTED_RATING_LINES_SQL

RATING_REJECTS_SQL = f"""
SELECT path, line_no, line, reason FROM ({LABELLED_RATING_LINES_SQL}) WHERE reason IS NOT NULL
"""

INGEST_MOVIES_SQL = f"""
SELECT path, line_no, movieid, title, year, genres
FROM ({LABELLED_MOVIE_LINES_SQL}) WHERE reason IS NULL
"""

MOVIE_REJECTS_SQL = f"""
SELECT path, line_no, line, reason FROM ({LABELLED_MOVIE_LINES_SQL}) WHERE reason IS NOT NULL
"""

LOAD_CATALOG_AND_RATINGS_SQL = f"""
WITH r AS ({ACCEPTED_RATING_LINES_SQL}),
t AS (SELECT movieid, count(*) AS ratings, sum(rating) AS total_rating FROM r GROUP BY movieid),
m AS ({INGEST_MOVIES_SQL})
SELECT m.movieid, m.title, m.year, m.genres, t.ratings, t.total_rating
FROM m LEFT JOIN t ON m.movieid = t.movieid
"""

RATINGS_APPEND_SQL = f"""
SELECT userid, movieid, rating, ts FROM ratings
UNION ALL
SELECT userid, movieid, rating, ts FROM ({ACCEPTED_RATING_LINES_SQL})
"""

MOVIE_COUNTERS_SQL = f"""
WITH d AS (
    SELECT movieid, count(*) AS n, sum(rating) AS s FROM ({ACCEPTED_RATING_LINES_SQL}) GROUP BY movieid
)
SELECT m._id, m.movieid,
    CASE WHEN d.n > 0 THEN coalesce(m.ratings, 0) + d.n ELSE m.ratings END AS ratings,
    CASE WHEN d.n > 0 THEN coalesce(m.total_rating, 0) + d.s ELSE m.total_rating END AS total_rating
FROM movies m LEFT JOIN d ON m.movieid = d.movieid
"""

USER_COUNTERS_SQL = f"""
WITH d AS (SELECT userid, count(*) AS n FROM ({ACCEPTED_RATING_LINES_SQL}) GROUP BY userid)
SELECT u._id, coalesce(u.userid, d.userid) AS userid,
    CASE WHEN d.n > 0 THEN coalesce(u.ratings, 0) + d.n ELSE u.ratings END AS ratings
FROM users u FULL OUTER JOIN d ON u.userid = d.userid
"""

USER_RATING_COUNTS_SQL = """
SELECT userid, count(*) AS ratings FROM ratings WHERE userid IS NOT NULL GROUP BY userid
"""

MOVIE_RATING_TOTALS_SQL = """
SELECT movieid, count(*) AS ratings, sum(rating) AS total_rating
FROM ratings WHERE movieid IS NOT NULL AND rating IS NOT NULL GROUP BY movieid
"""
