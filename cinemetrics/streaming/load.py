"""The streaming loader: ingest, counters and statistics as rating files land.

Each part is its own streaming query with its own checkpoint, so each can be
stopped, restarted and replayed independently; all read the same landing
folder.  ``run(available_now=True)`` processes every file that has landed and
returns; calling it again later (after a stop, a crash or new files)
resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetrics.streaming import counters, ingest

PARTS = ("ingest", "movie_totals", "user_totals", "movie_histogram")

# Key columns of the parts that keep running totals.
TOTAL_KEYS = {"movie_totals": ["movieid"], "user_totals": ["userid"], "movie_histogram": ["movieid", "rating"]}


class StreamingLoad:
    """Streaming load of one landing folder into one work folder."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        work_dir: str,
        max_files_per_trigger: int | None = 1,
        parts: tuple[str, ...] = PARTS,
        state_partitions: int | None = None,
        compact_after: int | None = 50,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.work_dir = work_dir.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger
        self.parts = parts
        self.state_partitions = state_partitions
        self.compact_after = compact_after

    def out(self, part: str) -> str:
        return f"{self.work_dir}/{part}"

    def checkpoint(self, part: str) -> str:
        return f"{self.work_dir}/checkpoints/{part}"

    def _stream(self) -> DataFrame:
        return ingest.landed_rating_lines(self.spark, self.landing_dir, self.max_files_per_trigger)

    def start(self, part: str, available_now: bool = True):
        if part == "ingest":
            return ingest.start_ingest(self._stream(), self.out(part), self.checkpoint(part), available_now)
        ratings = counters.accepted_stream(self._stream())
        if part == "movie_totals":
            agg = counters.running_totals(ratings, "movieid", with_total=True)
        elif part == "user_totals":
            agg = counters.running_totals(ratings, "userid", with_total=False)
        elif part == "movie_histogram":
            agg = counters.rating_histogram(ratings, "movieid")
        else:
            raise ValueError(f"unknown part {part!r}")
        return counters.start_updates(
            agg, self.out(part), self.checkpoint(part), available_now, state_partitions=self.state_partitions
        )

    def run(self, available_now: bool = True) -> None:
        """Run every part over what has landed; with ``available_now`` wait until done.

        Afterwards a part whose totals have more than ``compact_after`` batch
        folders past its newest snapshot is compacted.
        """
        started = [self.start(part, available_now) for part in self.parts]
        if available_now:
            for query in started:
                query.awaitTermination()
            if self.compact_after is not None:
                self.compact(min_batches=self.compact_after + 1)

    def compact(self, min_batches: int = 1) -> None:
        """Snapshot the current totals so later reads skip the batch folders they cover.

        Only parts with at least ``min_batches`` batch folders past their
        newest snapshot are compacted.
        """
        for part in self.parts:
            if part in TOTAL_KEYS and counters.batches_since_snapshot(self.spark, self.out(part)) >= min_batches:
                counters.compact(self.spark, self.out(part), TOTAL_KEYS[part])

    # Results -------------------------------------------------------------

    def ratings(self) -> DataFrame:
        return ingest.ingested_ratings(self.spark, self.out("ingest"))

    def rejects(self) -> DataFrame:
        return ingest.quarantined_lines(self.spark, self.out("ingest"))

    def lateness_by_file(self) -> DataFrame:
        return ingest.lateness_by_file(self.spark, self.out("ingest"))

    def movie_counters(self, movies: DataFrame) -> DataFrame:
        return counters.movie_counters(movies, counters.latest(self.spark, self.out("movie_totals"), ["movieid"]))

    def user_counters(self, users: DataFrame) -> DataFrame:
        return counters.user_counters(users, counters.latest(self.spark, self.out("user_totals"), ["userid"]))

    def rating_stats(self) -> DataFrame:
        histogram = counters.latest(self.spark, self.out("movie_histogram"), ["movieid", "rating"])
        return counters.stats_from_histogram(histogram, "movieid")
