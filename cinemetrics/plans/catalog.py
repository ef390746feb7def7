"""Catalogue jobs: genres, dumps, table exposure, keyed lookups and audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics import schemas
from cinemetrics.operators import audits, genres, stats
from cinemetrics.plans.database import Database
from cinemetrics.plans.loading import INGEST_MOVIES_SQL, MOVIES_CLUSTER, RATINGS_CLUSTER, USERS_CLUSTER
from cinemetrics.plans.tables import insert_into, write_and_read, write_table
from cinemetrics.session import run_dir
from cinemetrics.sources import bson_dump, bson_export, lines
from cinemetrics.sources.catalog import Tables, conform, read_typed, table_path

log = logging.getLogger(__name__)


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre entry of each catalogue document, with its position."""
    return genres.movie_genres(Tables(spark, root).movies())


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents per genre name, numbered in code-point order; written as the genres table."""
    out = genres.genre_counts(Tables(spark, root).movies())
    return write_and_read(out, f"{run_dir(spark, 'genre_counts')}/genres", cluster_by=("name",))


def genre_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, total, mean and likes per genre."""
    t = Tables(spark, root)
    return genres.genre_rating_stats(t.ratings(), t.movies())


def user_genre_likes(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, genre): the user's likes of movies having that genre."""
    t = Tables(spark, root)
    return genres.user_genre_likes(t.ratings(), t.movies())


def decoded_dump(spark: SparkSession, root: str) -> DataFrame:
    return bson_dump.decode_dump(Tables(spark, root).movie_dump())


def report_dump_files(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the per-file decode report and log every truncated file."""
    report = write_and_read(bson_dump.dump_file_report(Tables(spark, root).movie_dump()), f"{out}/dump_files")
    for row in report.where("truncated").select("path", "length", "complete_bytes").toLocalIterator():
        log.warning(
            "dump file %s ends in a truncated document (%d of %d bytes decoded)",
            row.path,
            row.complete_bytes,
            row.length,
        )
    return report


def dump_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every complete document of the dump files as a typed row (path, offset, fields)."""
    out = run_dir(spark, "dump_ingest")
    report_dump_files(spark, root, out)
    docs = write_and_read(decoded_dump(spark, root), f"{out}/movie_dump_docs")
    return docs.select("path", "offset", "_id", "movieid", "title", "year", "genres")


def dump_restore(spark: SparkSession, root: str) -> DataFrame:
    """Restore the movie collection from its dumps: one row per distinct ``_id``."""
    out = run_dir(spark, "dump_restore")
    report_dump_files(spark, root, out)
    docs = write_and_read(decoded_dump(spark, root), f"{out}/movie_dump_docs")
    write_table(bson_dump.duplicate_ids(docs), f"{out}/skipped_ids")
    return write_and_read(bson_dump.restore_collection(docs), f"{out}/movies", cluster_by=MOVIES_CLUSTER)


def dump_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the movie collection as dump files into the folder ``out``; return each document's bytes."""
    work = run_dir(spark, "dump_export")
    documents = write_and_read(bson_export.encoded_documents(Tables(spark, root).movies()), f"{work}/documents")
    bson_export.write_dump(documents, out or f"{work}/dump")
    return documents


def dump_catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids found only in the dump files, or only in the catalogue."""
    dumped = decoded_dump(spark, root).select("movieid")
    catalogued = Tables(spark, root).movies().select("movieid")
    return audits.two_sided_diff(dumped, catalogued, "movieid", "dump_only", "catalog_only")


def external_table(spark: SparkSession, root: str) -> DataFrame:
    """The rating collection as the SQL table ``integer_ratings``: userid, movieid and rating as int.

    The table is a view of the current database over the stored files: nothing is copied, and
    dropping it leaves the files.  Ratings are truncated toward zero.  A further call replaces it.
    """
    spark.sql(
        "CREATE OR REPLACE VIEW integer_ratings AS SELECT CAST(userid AS INT) AS userid, "
        "CAST(movieid AS INT) AS movieid, TRY_CAST(rating AS INT) AS rating "
        f"FROM parquet.`{Tables(spark, root).path('ratings')}`"
    )
    return spark.table("integer_ratings")


def typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """The rating collection read with a declared two-field schema (movieid int, rating double)."""
    return read_typed(spark, table_path(root, "ratings"), schemas.RATINGS, {"movieid": "int", "rating": "double"})


def laid_out(db: Database, name: str, rows: DataFrame, cluster_by: tuple[str, ...]) -> DataFrame:
    """The table ``name`` of ``db``, clustered for keyed reads; only the first call writes it."""
    return db.table(name) if db.has(name) else db.replace(name, rows, cluster_by)


def user_rating_lookup(spark: SparkSession, root: str, userid: int = 1, database: str | None = None) -> DataFrame:
    """Every rating of one user, read from the ratings that ``database`` holds clustered by user.

    The first lookup lays out ratings, movies and users; further ones only read.  The filter reaches
    the Parquet scan, which skips row groups by their min/max statistics.
    """
    t, db = Tables(spark, root), Database(spark, database)
    laid_out(db, "movies", t.movies(), MOVIES_CLUSTER)
    laid_out(db, "users", t.users(), USERS_CLUSTER)
    return laid_out(db, "ratings_by_user", t.ratings(), RATINGS_CLUSTER).where(F.col("userid") == F.lit(userid))


def movie_rating_lookup(spark: SparkSession, root: str, movieid: int = 1, database: str | None = None) -> DataFrame:
    """Every rating of one movie, read from the ratings that ``database`` holds clustered by movie.

    The second clustering column splits a hot movie over several files.
    """
    ratings = Tables(spark, root).ratings()
    by_movie = laid_out(Database(spark, database), "ratings_by_movie", ratings, ("movieid", "userid"))
    return by_movie.where(F.col("movieid") == F.lit(movieid))


def inserted_documents(documents: DataFrame, rated: DataFrame, key: str) -> DataFrame:
    """``rated`` rows whose ``key`` has no document yet, each with a new ``_id``.

    The id is made from the collection's key and its value, so a repeated or restarted insert gives
    the same one.  Its 96 bits set it apart from all others.
    """
    missing = rated.join(documents.select(key).distinct(), key, "left_anti")
    return missing.withColumn("_id", F.substring(F.md5(F.concat(F.lit(f"{key}:"), F.col(key).cast("string"))), 1, 24))


def complete_collections(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Insert a document for every user and movie that has ratings but none; return what was inserted.

    The documents are appended to ``users`` and ``movies`` of ``database``, which start as copies of
    those in ``root``.  A further run finds them there and inserts nothing.
    """
    t, db, work = Tables(spark, root), Database(spark, database), run_dir(spark, "complete_collections")
    rated = {
        "users": ("userid", stats.row_counts(t.ratings(), "userid", "ratings")),
        "movies": ("movieid", t.ratings().where("movieid IS NOT NULL").groupBy("movieid").agg(
            F.count("rating").alias("ratings"), F.sum("rating").alias("total_rating"))),
    }
    inserted = []
    for name, (key, counted) in rated.items():
        documents = laid_out(db, name, t.read(name), (key,))
        new = write_and_read(inserted_documents(documents, counted, key), f"{work}/{name}")
        insert_into(conform(new, documents.schema), db.full(name))
        inserted.append(new.select(F.lit(name).alias("collection"), F.col(key).alias("id"), "_id", "ratings"))
    return inserted[0].union(inserted[1])


def duplicate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """(user, movie) pairs rated more than once."""
    return audits.duplicate_ratings(Tables(spark, root).ratings())


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings of movie ids missing from the catalogue, per movie id."""
    t = Tables(spark, root)
    return audits.orphan_ratings(t.ratings(), t.movies())


def counter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Movie documents' stored counters next to values recomputed from ratings."""
    t = Tables(spark, root)
    actual = stats.rating_totals(t.ratings()).select(
        "movieid", F.col("ratings").alias("_cnt"), F.col("total_rating").alias("actual_total")
    )
    joined = t.movies().join(actual, "movieid", "left")
    actual_ratings = F.coalesce(F.col("_cnt"), F.lit(0).cast("bigint"))
    return joined.select(
        "_id",
        "movieid",
        F.col("ratings").alias("stored_ratings"),
        F.col("total_rating").alias("stored_total"),
        actual_ratings.alias("actual_ratings"),
        "actual_total",
        (F.coalesce(F.col("ratings"), F.lit(0)) == actual_ratings).alias("agrees"),
    )


def user_counter_audit(spark: SparkSession, root: str) -> DataFrame:
    """User documents' stored counters next to counts recomputed from ratings."""
    t = Tables(spark, root)
    actual = stats.row_counts(t.ratings(), "userid", "_cnt")
    joined = t.users().join(actual, "userid", "left")
    actual_count = F.coalesce(F.col("_cnt"), F.lit(0).cast("bigint"))
    return joined.select(
        "_id",
        "userid",
        F.col("ratings").alias("stored"),
        actual_count.alias("actual"),
        (F.coalesce(F.col("ratings"), F.lit(0)) == actual_count).alias("agrees"),
    )


def users_without_ratings(spark: SparkSession, root: str) -> DataFrame:
    """User ids with a document but no rating."""
    t = Tables(spark, root)
    return audits.keys_without_ratings(t.users(), t.ratings(), "userid")


def unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movie ids that no rating row has."""
    t = Tables(spark, root)
    return audits.keys_without_ratings(t.movies(), t.ratings(), "movieid")


def catalog_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids the catalogue text describes in more than one way."""
    parsed, _ = lines.parse_movie_lines(Tables(spark, root).movie_lines())
    return audits.catalog_conflicts(parsed)



# Reference SQL (DuckDB dialect) over tables registered under their names.

MOVIE_GENRES_SQL = """
SELECT _id, movieid, CAST(generate_subscripts(genres, 1) - 1 AS INTEGER) AS position, unnest(genres) AS genre
FROM movies
"""

GENRE_COUNTS_SQL = """
WITH c AS (SELECT name, count(*) AS count FROM (SELECT unnest(genres) AS name FROM movies) GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS _id, name, count FROM c
"""

GENRES_BY_MOVIE_SQL = """
SELECT DISTINCT movieid, name FROM (SELECT movieid, unnest(genres) AS name FROM movies WHERE movieid IS NOT NULL)
"""

GENRE_RATING_STATS_SQL = f"""
SELECT g.name, count(*) AS count, sum(r.rating) AS total, sum(r.rating) / count(*) AS mean,
    count(*) FILTER (WHERE r.rating >= 4.0 AND NOT isnan(r.rating)) AS likes
FROM ratings r JOIN ({GENRES_BY_MOVIE_SQL}) g ON r.movieid = g.movieid
WHERE r.rating IS NOT NULL
GROUP BY g.name
"""

USER_GENRE_LIKES_SQL = f"""
SELECT r.userid, g.name, count(*) AS likes
FROM ratings r JOIN ({GENRES_BY_MOVIE_SQL}) g ON r.movieid = g.movieid
WHERE r.rating >= 4.0 AND NOT isnan(r.rating) AND r.userid IS NOT NULL
GROUP BY r.userid, g.name
"""

EXTERNAL_TABLE_SQL = """
SELECT CAST(userid AS INTEGER) AS userid, CAST(movieid AS INTEGER) AS movieid,
    CAST(trunc(rating) AS INTEGER) AS rating
FROM ratings
"""

TYPED_SCAN_SQL = """
SELECT CAST(movieid AS INTEGER) AS movieid, rating FROM ratings
"""

USER_RATING_LOOKUP_SQL = """
SELECT userid, movieid, rating, ts FROM ratings WHERE userid = 1
"""

MOVIE_RATING_LOOKUP_SQL = """
SELECT userid, movieid, rating, ts FROM ratings WHERE movieid = 1
"""

DUPLICATE_RATINGS_SQL = """
WITH combos AS (
    SELECT userid, movieid, rating, ts, count(*) AS c FROM ratings
    WHERE userid IS NOT NULL AND movieid IS NOT NULL GROUP BY ALL
)
SELECT userid, movieid, sum(c) AS row_count, sum(c) - count(*) AS identical,
    count(DISTINCT rating) AS distinct_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM combos GROUP BY userid, movieid HAVING sum(c) >= 2
"""

ORPHAN_RATINGS_SQL = """
SELECT movieid, count(*) AS row_count, count(DISTINCT userid) AS users
FROM ratings r
WHERE movieid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieid = r.movieid)
GROUP BY movieid
"""

COUNTER_AUDIT_SQL = """
WITH a AS (
    SELECT movieid, count(*) AS n, sum(rating) AS s FROM ratings
    WHERE movieid IS NOT NULL AND rating IS NOT NULL GROUP BY movieid
)
SELECT m._id, m.movieid, m.ratings AS stored_ratings, m.total_rating AS stored_total,
    coalesce(a.n, 0) AS actual_ratings, a.s AS actual_total,
    coalesce(m.ratings, 0) = coalesce(a.n, 0) AS agrees
FROM movies m LEFT JOIN a ON m.movieid = a.movieid
"""

USER_COUNTER_AUDIT_SQL = """
WITH a AS (SELECT userid, count(*) AS n FROM ratings WHERE userid IS NOT NULL GROUP BY userid)
SELECT u._id, u.userid, u.ratings AS stored, coalesce(a.n, 0) AS actual,
    coalesce(u.ratings, 0) = coalesce(a.n, 0) AS agrees
FROM users u LEFT JOIN a ON u.userid = a.userid
"""

USERS_WITHOUT_RATINGS_SQL = """
SELECT DISTINCT userid FROM users u
WHERE userid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userid = u.userid)
"""

UNRATED_MOVIES_SQL = """
SELECT DISTINCT movieid FROM movies m
WHERE movieid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieid = m.movieid)
"""

CATALOG_CONFLICTS_SQL = f"""
SELECT movieid, count(DISTINCT (title, year, genres)) AS versions, count(*) AS lines
FROM ({INGEST_MOVIES_SQL}) GROUP BY movieid HAVING count(DISTINCT (title, year, genres)) >= 2
"""

# New ids are made from the key, as in the job.
COMPLETE_COLLECTIONS_SQL = """
SELECT 'users' AS collection, userid AS id, substr(md5('userid:' || userid), 1, 24) AS _id, count(*) AS ratings
FROM ratings WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM users) GROUP BY userid
UNION ALL
SELECT 'movies', movieid, substr(md5('movieid:' || movieid), 1, 24), count(rating)
FROM ratings WHERE movieid IS NOT NULL AND movieid NOT IN (SELECT movieid FROM movies) GROUP BY movieid
"""
