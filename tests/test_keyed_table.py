"""Stored tables that a merge changes in part."""

import pytest
from pyspark.sql import functions as F

from dimloom import jobs
from dimloom.operators.keyed_table import KeyedTable
from dimloom.operators.merge import upsert_columns
from dimloom.plans import immigration

SCHEMA = "id long, first string, last string"


def _merge(table, spark, ids, value):
    batch = spark.createDataFrame([(i, value, value) for i in ids], SCHEMA)
    return table.merge(batch, lambda stored: upsert_columns(stored, batch, ["id"], ["last"], ["last"]))


def test_merge_writes_only_the_buckets_of_its_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["id"], buckets=8)
    assert table.read().count() == 0 and _merge(table, spark, [], "a") == []
    _merge(table, spark, range(100), "a")
    before = table.folders()
    touched = _merge(table, spark, [3, 1000], "b")
    after = table.folders()
    assert len(before) == 8 and 1 <= len(touched) <= 2
    assert {b for b in before if before[b] != after[b]} == set(touched)
    rows = {r.id: (r.first, r.last) for r in table.read().collect()}
    assert rows == {i: ("a", "a") for i in range(100)} | {3: ("a", "b"), 1000: ("b", "b")}
    assert table.read(table.versions()[0]).count() == 100


def test_interrupted_merge_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["id"], buckets=4)
    _merge(table, spark, range(10), "a")
    batch = spark.createDataFrame([(1, "b", "b")], SCHEMA)
    with pytest.raises(Exception):
        table.merge(batch, lambda stored: stored.withColumn("last", F.raise_error(F.lit("stopped")).cast("string")))
    assert {r.last for r in table.read().collect()} == {"a"}
    _merge(table, spark, [1], "b")
    assert {r.id: r.last for r in table.read().collect()}[1] == "b"
    with pytest.raises(ValueError):
        KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["id"], buckets=5).read()


def test_stored_travellers_are_not_shuffled(spark, data_dir, tmp_path):
    clean = jobs.clean_immigration(spark, f"{data_dir}/sf0.001")
    path = str(tmp_path / "travellers")
    immigration.refresh_immigrants(spark, path, clean, buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so that the join is one of large tables
    try:
        with immigration._traveller_table(spark, path, 4) as name:
            fresh = immigration.new_travellers(clean, spark.table(name), 4)
            plan = fresh._jdf.queryExecution().executedPlan().toString()
            assert fresh.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    stored = plan[plan.index("LeftAnti") :].split("FileScan")[-1]
    assert "Bucketed: true" in stored and plan.count("Exchange") == 2  # distinct rows, then their buckets


def test_refresh_of_no_arrivals(spark, data_dir, tmp_path):
    records = spark.read.parquet(f"{data_dir}/sf0.001/immigration_records.parquet")
    records.limit(0).write.parquet(str(tmp_path / "immigration_records.parquet"))
    assert jobs.immigration_refresh(spark, str(tmp_path)).count() == 0
