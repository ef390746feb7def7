"""Ratings analytics on Spark.

A library of DataFrame jobs over a movie-rating service: ingest raw text
feeds and binary collection dumps into typed tables, keep per-movie and
per-user counters (in batch or as a stream), compute exact and approximate
rating statistics, find movies liked by the same users, and predict ratings
with alternating-least-squares matrix factorization.

Layout:

* ``sources``   -- declared-schema readers, the two text grammars, the dump decoder
* ``functions`` -- reusable column expressions
* ``operators`` -- DataFrame -> DataFrame building blocks (stats, pairs, ...)
* ``plans``     -- whole jobs that read a data root, write tables and return results
* ``streaming`` -- Structured Streaming versions of the loader and counters
"""

__all__ = ["schemas", "session"]
