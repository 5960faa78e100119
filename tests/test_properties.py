"""Properties of jobs whose exact output is open (surrogate ids, approximate
quantiles, incremental loads)."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom import jobs
from dimloom.operators.profile import impute_median, profile_duplicates, profile_numeric
from dimloom.operators.quantiles import exact_quantiles
from dimloom.plans import immigration


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    "name,id_col,source",
    [
        ("immigrant_details", "immigrant_id", "clean_immigration"),
        ("airline_dim", "airline_id", "clean_immigration"),
        ("trip_fact", "trip_id", "clean_immigration"),
        ("airport_dim", "airport_id", "clean_airports"),
        ("population_details", "population_id", "clean_demographics"),
        ("demographic_summary", "summary_id", "clean_demographics"),
    ],
)
def test_model_tables_keep_every_row_with_distinct_ids(spark, folder, name, id_col, source):
    table = getattr(jobs, name)(spark, folder)
    n = getattr(jobs, source)(spark, folder).count()
    stats = table.agg(F.count("*").alias("n"), F.count_distinct(id_col).alias("ids"), F.count(id_col).alias("nn")).first()
    assert (stats.n, stats.ids, stats.nn) == (n, n, n)


def test_text_numbers_and_no_nan(spark, folder):
    temp = jobs.temperature_dim(spark, folder)
    assert temp.schema["month"].dataType.simpleString() == "string"
    assert temp.where(F.col("Avg_temp").isin("nan", "NaN")).count() == 0
    details = jobs.immigrant_details(spark, folder)
    assert details.where(F.col("occupation") == "nan").count() == 0


def test_refresh_stores_each_traveller_once(spark, folder):
    table = jobs.immigration_refresh(spark, folder)
    clean = jobs.clean_immigration(spark, folder)
    distinct = clean.select(*immigration.IMMIGRANT_COLUMNS).distinct().count()
    stats = table.agg(F.count("*").alias("n"), F.count_distinct("immigrant_id").alias("ids")).first()
    assert stats.n == stats.ids == distinct


def test_refresh_keeps_stored_ids(spark, folder, tmp_path):
    clean = jobs.clean_immigration(spark, folder)
    path = os.path.join(str(tmp_path), "travellers")
    first = clean.where(F.col("immig_month") <= 6)
    immigration.refresh_immigrants(spark, path, first)
    before = sorted(immigration.read_immigrants(spark, path).collect())
    immigration.refresh_immigrants(spark, path, clean)
    immigration.refresh_immigrants(spark, path, clean)
    after = immigration.read_immigrants(spark, path)
    assert set(before) <= set(after.collect())
    assert after.count() == clean.select(*immigration.IMMIGRANT_COLUMNS).distinct().count()


def test_approximate_quartiles_within_rank_error(spark, folder):
    df = spark.read.parquet(f"{folder}/immigration_records.parquet")
    exact = {r.column_name: r for r in profile_numeric(df).collect()}
    approx = {r.column_name: r for r in profile_numeric(df, approximate=True, accuracy=10000).collect()}
    assert exact.keys() == approx.keys()
    for name, a in approx.items():
        e = exact[name]
        assert (a["count"], a["min"], a["max"]) == (e["count"], e["min"], e["max"])
        values = sorted(r[0] for r in df.select(F.col(name).cast("double")).where(F.col(name).isNotNull() & ~F.isnan(name)).collect())
        n = len(values)
        for q, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]:
            v = a[q]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, f"{name}.{q} is not a column value"
            target = (n - 1) * p
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approximate_median_fill(spark, folder):
    df = spark.read.parquet(f"{folder}/city_temperatures.parquet")
    num = ["AverageTemperature", "AverageTemperatureUncertainty"]
    text = ["dt", "City", "Country", "Latitude", "Longitude"]
    exact = impute_median(df, num, text)
    approx = impute_median(df, num, text, approximate=True)
    assert exact.count() == approx.count()
    missing = df.where(F.col("AverageTemperature").isNull() | F.isnan("AverageTemperature")).count()
    filled = approx.join(df.where(F.col("AverageTemperature").isNull() | F.isnan("AverageTemperature")), text, "left_semi")
    if missing:
        assert filled.select("AverageTemperature").distinct().count() == 1


def test_staged_fact_ids_are_dense(spark, folder):
    fact = jobs.staged_songplays(spark, folder)
    ids = sorted(r[0] for r in fact.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    assert len(ids) == jobs.staged_star_load(spark, folder).where("table_name = 'songplays'").first().row_count


def test_star_reload_drops_tables_but_not_data(spark, data_dir, tmp_path):
    from dimloom.plans import keyed_star
    from dimloom.sources.files import read_table

    small = f"{data_dir}/sf0.001"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS reload_test LOCATION '{tmp_path}/db'")
    cat, log = read_table(spark, small, "song_files"), read_table(spark, small, "activity_log")
    first = {r.table_name: r.row_count for r in keyed_star.keyed_star_load(spark, cat, log, "reload_test").collect()}
    location = spark.sql("DESCRIBE TABLE EXTENDED reload_test.songs").where("col_name = 'Location'").first().data_type
    second = {r.table_name: r.row_count for r in keyed_star.keyed_star_load(spark, cat, log, "reload_test").collect()}
    assert first == second
    assert spark.read.parquet(location).count() == first["songs"]


@pytest.mark.parametrize("name", ["keyed_songplays", "keyed_users", "listener_level_changes", "plays_by_session", "hourly_songplays"])
def test_results_do_not_depend_on_partition_count(spark, data_dir, name):
    small = f"{data_dir}/sf0.001"
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        a = sorted(getattr(jobs, name)(spark, small).collect())
        spark.conf.set(key, "11")
        b = sorted(getattr(jobs, name)(spark, small).collect())
    finally:
        spark.conf.set(key, before)
    assert a == b


def test_ordered_results_come_back_in_order(spark, folder):
    playlist = [r.itemInSession for r in jobs.lookup_session_playlist(spark, folder).collect()]
    assert playlist == sorted(playlist) and playlist
    listeners = [r.userId for r in jobs.lookup_song_listeners(spark, folder).collect()]
    assert listeners == sorted(listeners) and listeners
    paths = [r.file_path for r in jobs.preview_rows(spark, folder).collect()]
    assert paths == sorted(paths) and len(paths) == 5
    nulls = [(-r.missing, r.column_name) for r in jobs.profile_nulls(spark, folder).collect()]
    assert nulls == sorted(nulls)
    ranks = [r.rank for r in jobs.top_songs(spark, folder).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_refresh_separates_rows_that_share_a_hash(spark, tmp_path):
    # Two made-up travellers with gender and occupation swapped between a value
    # and NULL: the row hash skips NULLs, so both hash alike; both must be stored.
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("city_code", "int"), ("country_code", "int"), ("age", "int"), ("gender", "string"), ("occupation", "string"),
        ("birth_year", "int"), ("date_to_stay", "string"), ("INSnum", "string"), ("admission_number", "bigint"),
        ("admission_class", "string")])
    a = spark.createDataFrame([(1, 2, 30, "F", None, 1986, "x", "n", 5, "B2")], cols)
    b = spark.createDataFrame([(1, 2, 30, None, "F", 1986, "x", "n", 5, "B2")], cols)
    key = F.xxhash64(*[F.col(c) for c in immigration.IMMIGRANT_COLUMNS])
    assert a.select(key).first()[0] == b.select(key).first()[0]
    path = str(tmp_path / "t")
    immigration.refresh_immigrants(spark, path, a)
    immigration.refresh_immigrants(spark, path, b)
    immigration.refresh_immigrants(spark, path, a.unionByName(b))
    out = immigration.read_immigrants(spark, path)
    assert out.count() == 2
    assert out.select("immigrant_id").distinct().count() == 2


def test_quantiles_of_awkward_values(spark):
    rng = np.random.default_rng(8)
    columns = {
        "wide": np.concatenate([10.0 ** rng.uniform(-300, 300, 500), -(10.0 ** rng.uniform(-300, 300, 500))]),
        "largest": np.array([1.7976931348623157e308, -1.7976931348623157e308, 5e-324, 0.0] * 250),
        "endless": np.concatenate([[math.inf] * 300, [-math.inf] * 300, rng.standard_normal(400)]),
        "few": rng.integers(0, 3, 1000).astype(float),
        "none": np.full(1000, math.nan),
    }
    frame = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    found = exact_quantiles(frame.repartition(5), list(columns), [0.0, 0.25, 0.5, 0.999])
    for name, values in columns.items():
        ordered = sorted(values)
        for p in (0.0, 0.25, 0.5, 0.999):
            low, high = ordered[math.floor(999 * p)], ordered[math.ceil(999 * p)]
            expected = low if low == high else low + (high - low) * (999 * p - math.floor(999 * p))
            assert found[name, p] == (None if name == "none" else expected)


def test_repeats_tell_nulls_apart(spark):
    rows = [("a", None), (None, "a"), ("a", None), (None, None), ("", None)]
    report = profile_duplicates(spark.createDataFrame(rows, "x string, y string"), "t").first()
    assert (report.rows, report.distinct_rows, report.repeats, report.has_repeats) == (5, 4, 1, True)


def test_linked_trips_keep_their_columns(spark, data_dir):
    clean = jobs.clean_immigration(spark, f"{data_dir}/odd")
    trips = jobs.linked_trip_load(spark, f"{data_dir}/odd").collect()
    columns = [*immigration.IMMIGRANT_COLUMNS, "airline", "flight_num"]
    days = [F.date_add(F.lit("1960-01-01").cast("date"), F.col(c).cast("int")).alias(c) for c in ("arrival_date", "departure_date")]
    expected = clean.select(*columns, *days).collect()
    assert sorted(repr([r[c] for c in (*columns, "arrival_date", "departure_date")]) for r in trips) == sorted(repr([*r]) for r in expected)
    assert len({r.trip_id for r in trips}) == len(trips)
    for key, own in (("immigrant_id", immigration.IMMIGRANT_COLUMNS), ("airline_id", ["airline", "flight_num"])):
        found = {(r[key], *(r[c] for c in own)) for r in trips}
        assert len(found) == len({f[0] for f in found}) == len({f[1:] for f in found})
