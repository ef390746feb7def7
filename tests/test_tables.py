"""Sources and sinks: conform-on-read, generic readers and writers, tables."""

from __future__ import annotations

import json
import os
import tempfile

from cinemetrics import schemas
from cinemetrics.plans import tables
from cinemetrics.sources.catalog import conform, read_collection, read_typed, table_path


def test_conform_fills_and_casts(spark):
    df = spark.createDataFrame([(1, "7")], "userid int, ratings string")
    out = conform(df, schemas.USERS)
    assert out.columns == ["_id", "userid", "ratings"]
    assert [tuple(r) for r in out.collect()] == [(None, 1, 7)]
    assert dict(out.dtypes)["userid"] == "bigint"


def test_read_json_collection(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up documents; the second lacks a field.
    with open(os.path.join(folder, "users.json"), "w") as f:
        f.write(json.dumps({"_id": "a", "userid": 1, "ratings": 3}) + "\n")
        f.write(json.dumps({"_id": "b", "userid": 2}) + "\n")
    out = read_collection(spark, folder, schemas.USERS, fmt="json")
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 3), ("b", 2, None)]


def test_typed_scan_prunes_columns(spark, data_dir):
    df = read_typed(spark, table_path(f"{data_dir}/sf0.001", "ratings"), schemas.RATINGS, {"movieid": "int", "rating": "double"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<movieid:bigint,rating:double>" in plan
    assert df.dtypes == [("movieid", "int"), ("rating", "double")]


def test_tables_append_overwrite_drop(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    tables.write_collection(df, f"{folder}/coll")
    tables.write_collection(df, f"{folder}/coll", mode="append")
    assert spark.read.parquet(f"{folder}/coll").count() == 2

    ext = tables.register_external(spark, "ext_pairs", f"{folder}/coll")
    assert ext.count() == 2
    tables.insert_into(df, "ext_pairs")
    assert spark.table("ext_pairs").count() == 3
    tables.drop_table(spark, "ext_pairs")
    assert spark.read.parquet(f"{folder}/coll").count() == 3  # files survive the drop

    replaced = tables.replace_table(df, "scratch_pairs")
    assert replaced.count() == 1
    tables.replace_table(df.union(df), "scratch_pairs")
    assert spark.table("scratch_pairs").count() == 2
    tables.drop_table(spark, "scratch_pairs")
