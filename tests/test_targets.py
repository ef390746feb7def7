"""Jobs that write to a folder the caller names: what one run stores, the next one sees."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cinemetrics.plans import loading


def test_appends_add_up(spark, data_dir, tmp_path):
    table = f"{tmp_path}/ratings"
    once = loading.ratings_append(spark, f"{data_dir}/sf0.001", table).count()
    loading.ratings_append(spark, f"{data_dir}/sf0.001", table)
    assert once > 0 and spark.read.parquet(table).count() == 2 * once


def test_counters_go_on_from_the_last_run(spark, data_dir, tmp_path):
    first, second = f"{tmp_path}/first", f"{tmp_path}/second"
    for job in (loading.movie_counters, loading.user_counters):
        total = F.sum("ratings")
        stored = job(spark, f"{data_dir}/sf0.001", out=first)
        added = job(spark, f"{data_dir}/sf0.001", before=first, out=second)
        assert added.count() == stored.count()
        assert added.agg(total).first()[0] > stored.agg(total).first()[0]


def test_loading_into_an_existing_target_fails(spark, data_dir, tmp_path):
    loaded = loading.load_catalog_and_ratings(spark, f"{data_dir}/sf0.001", f"{tmp_path}/loaded")
    rows = loaded.count()
    with pytest.raises(AnalysisException):
        loading.load_catalog_and_ratings(spark, f"{data_dir}/sf0.001", f"{tmp_path}/loaded")
    assert loaded.count() == rows
