"""The streaming loader on landing files written by the test, with a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import bag

from cinemetrics import schemas
from cinemetrics.sources import lines
from cinemetrics.streaming import counters

UTC = dt.timezone.utc


def landing_rows(file_no):
    """Made-up rating lines of one landed file, with malformed, late and repeated lines."""
    when = dt.datetime(2011, 1, 1 + file_no, tzinfo=UTC)
    epoch = int(when.timestamp())
    texts = [
        f"{file_no + 1}::10::4.5::{epoch - 3600}",
        f"{file_no + 2}::20::3::{epoch - 5 * 86400}",
        f"{file_no + 2}::20::3::{epoch - 5 * 86400}",
        f"7::{30 + file_no}::5::{epoch + 60}",
        "header::line",
        "",
    ]
    return [(f"ratings_{file_no}.dat", i + 1, t, when) for i, t in enumerate(texts)]


def land(spark, landing, file_no):
    stage = tempfile.mkdtemp(prefix="stage-")
    spark.createDataFrame(landing_rows(file_no), schemas.RATING_LINES).coalesce(1).write.mode("overwrite").parquet(stage)
    part = next(f for f in os.listdir(stage) if f.startswith("part-"))
    os.replace(os.path.join(stage, part), os.path.join(landing, f"{file_no:03d}.parquet"))


def test_a_snapshot_never_claims_the_newest_batch(spark, tmp_path):
    # totals made up for the test; batch 1 is half-written when the snapshot is taken
    out = str(tmp_path / "totals")

    def write(batch, rows):
        df = spark.createDataFrame([(*r, batch) for r in rows], "movieid long, n long, _batch long")
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch}")

    write(0, [(1, 1), (2, 1)])
    write(1, [(1, 2)])
    assert counters.compact(spark, out, ["movieid"]) == 0
    write(1, [(1, 2), (3, 5)])
    assert bag(counters.latest(spark, out, ["movieid"]).collect()) == bag([(1, 2), (2, 1), (3, 5)])
