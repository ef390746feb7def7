"""Declared schemas of every stored table and job output.

Storage is document-shaped and loosely typed, so every reader declares the
schema it expects and conforms the scan to it (select, cast, fill missing
fields with NULL).  Ids are 64-bit integers; counters are 64-bit.
"""

from pyspark.sql import types as T

STATS = T.StructType(
    [
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("std", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("total", T.DoubleType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("ratings", T.LongType()),
        T.StructField("total_rating", T.DoubleType()),
        T.StructField("stats", STATS),
    ]
)

USERS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("userid", T.LongType()),
        T.StructField("ratings", T.LongType()),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

MOVIE_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

MOVIE_DUMP = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Parsed rating line: provenance plus the typed rating.
PARSED_RATINGS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PARSED_MOVIES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# One decoded document of a movie-collection dump.
DUMP_DOCS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("_id", T.StringType()),
        T.StructField("movieid", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("ratings", T.LongType()),
        T.StructField("total_rating", T.DoubleType()),
    ]
)

TABLES = {
    "movies": MOVIES,
    "users": USERS,
    "ratings": RATINGS,
    "movie_lines": MOVIE_LINES,
    "rating_lines": RATING_LINES,
    "movie_dump": MOVIE_DUMP,
}
