"""The immigration model: profile and clean four inputs (arrival records,
airport codes, city demographics, monthly city temperatures) and build
eight tables, each with a 64-bit surrogate id.

Order matters: missing-value and duplicate removal look at all source
columns before anything is projected, and no table is deduplicated after
projecting. Missing values are NULL, never NaN or the text 'nan'.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.numbers import number_text, truncate_to_int, truncate_toward_zero
from dimloom.functions.text import split_part_text
from dimloom.operators.dedupe import row_digest
from dimloom.operators.keys import surrogate_key
from dimloom.operators import profile as prof
from dimloom.operators.quality import QualityError
from dimloom.operators.sinks import write_parquet, write_partitioned
from dimloom.workspace import path_exists

# Source name -> cleaned name of the arrival records.
IMMIGRATION_RENAMES = {
    "i94yr": "immig_year", "i94mon": "immig_month", "i94cit": "city_code", "i94res": "country_code",
    "i94port": "departure_port", "arrdate": "arrival_date", "i94mode": "immig_mode", "i94addr": "arrival_port",
    "depdate": "departure_date", "i94bir": "age", "i94visa": "visa_type", "occup": "occupation",
    "entdepa": "arrival_flag", "entdepd": "departure_flag", "matflag": "match_flag", "entdepu": "update_flag",
    "biryear": "birth_year", "dtaddto": "date_to_stay", "insnum": "INSnum", "admnum": "admission_number",
    "fltno": "flight_num", "visatype": "admission_class",
}
# Coded numbers made integers (admission numbers need 64 bits).
INTEGER_CODES = {
    "i94cit": "int", "i94res": "int", "i94bir": "int", "biryear": "int", "admnum": "bigint",
    "arrdate": "int", "i94mode": "int", "i94visa": "int",
}
REQUIRED_TEXT = ["airline", "gender", "visapost"]

DEMOGRAPHIC_RENAMES = {
    "male_population": "male_portion", "female_population": "female_portion",
    "total_population": "total_portion", "number_of_veterans": "num_veterans",
    "average_household_size": "avg_houshold_size",
}

# Stored name, partition columns.
TABLES = {
    "immigrant_details": ("immigrant_details", ["country_code", "birth_year"]),
    "airline_dim": ("airline", []),
    "trip_fact": ("trip", []),
    "airport_dim": ("airport", []),
    "temperature_dim": ("temperature", ["year", "month"]),
    "temperature_time": ("time", ["year", "month"]),
    "population_details": ("population_details", ["state", "city"]),
    "demographic_summary": ("demographic_summary", ["state", "city"]),
}

IMMIGRANT_COLUMNS = [
    "city_code", "country_code", "age", "gender", "occupation", "birth_year",
    "date_to_stay", "INSnum", "admission_number", "admission_class",
]


def clean_immigration(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned arrivals, rejected rows).

    Drops the saved row index and rows missing airline, gender or visa post;
    rows missing a coded integer are set aside as rejected. Codes are
    truncated toward zero; departure_date is truncated but stays DOUBLE.
    """
    base = records.drop("_c0").dropna(subset=REQUIRED_TEXT)
    missing = None
    for c in INTEGER_CODES:
        m = F.col(c).isNull() | F.isnan(F.col(c))
        missing = m if missing is None else (missing | m)
    rejected = base.where(missing)
    kept = base.where(~missing)
    typed = kept.withColumns({c: truncate_to_int(c, t) for c, t in INTEGER_CODES.items()}).withColumn(
        "depdate", truncate_toward_zero("depdate")
    )
    return typed.withColumnsRenamed(IMMIGRATION_RENAMES), rejected


def clean_airports(airports: DataFrame) -> DataFrame:
    """Complete, distinct rows; seven columns under their new names."""
    return (
        airports.dropna()
        .distinct()
        .select(
            "type",
            "name",
            F.col("iso_country").alias("country"),
            F.col("iso_region").alias("region"),
            "municipality",
            F.col("iata_code").alias("IATA_code"),
            "local_code",
        )
    )


def clean_demographics(demographics: DataFrame) -> DataFrame:
    """Complete rows; five short names; veterans as INT."""
    renamed = demographics.dropna().withColumnsRenamed(DEMOGRAPHIC_RENAMES)
    return renamed.withColumn("num_veterans", truncate_to_int("num_veterans"))


def clean_temperatures(temperatures: DataFrame, country: str = "United States") -> DataFrame:
    """Complete rows of one country; five columns plus year and month text."""
    kept = temperatures.dropna().where(F.col("Country") == country)
    return kept.select(
        F.col("dt").alias("datetime"),
        F.col("AverageTemperature").alias("Avg_temp"),
        F.col("AverageTemperatureUncertainty").alias("Avg_temp_uncert"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        split_part_text("dt", "-", 1).alias("year"),
        split_part_text("dt", "-", 2).alias("month"),
    )


def immigrant_details(clean: DataFrame) -> DataFrame:
    return surrogate_key(clean.select(*IMMIGRANT_COLUMNS), "immigrant_id")


def airline_dim(clean: DataFrame) -> DataFrame:
    return surrogate_key(clean.select("airline", "flight_num"), "airline_id")


def trip_fact(clean: DataFrame) -> DataFrame:
    cols = [
        "arrival_date", "departure_date", "arrival_port", "departure_port", "arrival_flag",
        "departure_flag", "immig_mode", "visa_type", "visapost",
    ]
    return surrogate_key(clean.select(*cols), "trip_id")


def airport_dim(clean: DataFrame) -> DataFrame:
    return surrogate_key(clean.select("type", "name", "country", "region", "local_code", "IATA_code"), "airport_id")


def temperature_dim(clean: DataFrame) -> DataFrame:
    t = clean.select(
        "datetime",
        number_text("Avg_temp").alias("Avg_temp"),
        number_text("Avg_temp_uncert").alias("Avg_temp_uncert"),
        "city",
        "country",
        "year",
        "month",
    )
    return surrogate_key(t, "temp_id")


def temperature_time(clean: DataFrame) -> DataFrame:
    return surrogate_key(clean.select("datetime", "year", "month"), "time_id")


def population_details(clean: DataFrame) -> DataFrame:
    t = clean.select(
        "female_portion", "male_portion", F.col("total_portion").cast("int").alias("total_portion"), "city", "state", "race"
    )
    return surrogate_key(t, "population_id")


def demographic_summary(clean: DataFrame) -> DataFrame:
    t = clean.select(
        "city", "state", "median_age", "num_veterans", number_text("foreign_born").alias("foreign_born"), "avg_houshold_size"
    )
    return surrogate_key(t, "summary_id")


def build_model(
    records: DataFrame, airports: DataFrame, demographics: DataFrame, temperatures: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight model tables (by builder name) and the rejected arrival rows."""
    imm, rejected = clean_immigration(records)
    air = clean_airports(airports)
    demo = clean_demographics(demographics)
    temp = clean_temperatures(temperatures)
    tables = {
        "immigrant_details": immigrant_details(imm),
        "airline_dim": airline_dim(imm),
        "trip_fact": trip_fact(imm),
        "airport_dim": airport_dim(air),
        "temperature_dim": temperature_dim(temp),
        "temperature_time": temperature_time(temp),
        "population_details": population_details(demo),
        "demographic_summary": demographic_summary(demo),
    }
    return tables, rejected


def write_model(tables: dict[str, DataFrame], out_dir: str, counts: dict[str, int] | None = None) -> dict[str, str]:
    """Write each table with its partition layout; returns stored name -> path.

    ``counts`` is told the rows of each stored table. Partitioned ones are counted while they are
    written, as reading them again would open a file in every folder.
    """
    paths = {}
    for builder, df in tables.items():
        stored, layout = TABLES[builder]
        path = f"{out_dir.rstrip('/')}/{stored}"
        written = Observation() if layout and counts is not None else None
        if layout:
            write_partitioned(df, path, layout, written=written)
        else:
            write_parquet(df, path)
        if counts is not None:
            counts[stored] = written.get.get("rows", 0) if written else df.sparkSession.read.schema(df.schema).parquet(path).count()
        paths[stored] = path
    return paths


def read_model(spark: SparkSession, tables: dict[str, DataFrame], paths: dict[str, str]) -> dict[str, DataFrame]:
    """Stored tables read back in their declared column order and types
    (partition columns come back as text where they were written as text)."""
    out = {}
    for builder, df in tables.items():
        stored, _ = TABLES[builder]
        back = spark.read.schema(df.schema).parquet(paths[stored])
        out[stored] = back.select(*df.columns)
    return out


def report_schemas(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, position, column_name, data_type for every column."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, i, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def report_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rows, columns for every table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        out = part if out is None else out.unionByName(part)
    return out


def profile_inputs(inputs: dict[str, DataFrame], ignore: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Shape, missing values, numeric summary and repeats of each input."""
    ignore = ignore or {}
    out = {}
    for name, df in inputs.items():
        out[f"{name}_shape"] = prof.profile_shape(df, name)
        out[f"{name}_nulls"] = prof.profile_nulls(df)
        out[f"{name}_numeric"] = prof.profile_numeric(df, approximate=True)
        out[f"{name}_repeats"] = prof.profile_duplicates(df, name, ignore.get(name))
    return out


def immigration_load(
    spark: SparkSession,
    records: DataFrame,
    airports: DataFrame,
    demographics: DataFrame,
    temperatures: DataFrame,
    out_dir: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Whole job: profile the inputs, clean them, write the eight tables
    (rejected arrival rows to ``rejected``, all reports to ``reports``), and
    report the stored shapes.

    Returns (table_name, row_count, column_count per stored table; the
    profile reports, already computed).
    """
    inputs = {
        "immigration_records": records,
        "airport_codes": airports,
        "us_city_demographics": demographics,
        "city_temperatures": temperatures,
    }
    reports = profile_inputs(inputs, {"immigration_records": ["_c0"]})
    reports = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in reports.items()}
    tables, rejected = build_model(records, airports, demographics, temperatures)
    write_parquet(rejected, f"{out_dir.rstrip('/')}/rejected")
    counts: dict[str, int] = {}
    write_model(tables, out_dir, counts)
    stored = {TABLES[builder][0]: table for builder, table in tables.items()}
    reports["schemas"] = report_schemas(stored)
    shapes = [(name, counts[name], len(table.columns)) for name, table in stored.items()]
    reports["shapes"] = spark.createDataFrame(shapes, "table_name string, rows bigint, columns int")
    for name, report in reports.items():
        write_parquet(report.coalesce(1), f"{out_dir.rstrip('/')}/reports/{name}")
    shapes = spark.read.parquet(f"{out_dir.rstrip('/')}/reports/shapes").select(
        "table_name", F.col("rows").alias("row_count"), F.col("columns").alias("column_count")
    )
    return shapes, reports


def arrivals_by_state(records: DataFrame, demographics: DataFrame) -> DataFrame:
    """Arrivals per destination state and visa purpose, against its city residents.

    Records that are equal but for their row index count once. A city counts once,
    with its largest total when its rows disagree. Records without a state share
    the row without a code.
    """
    distinct = records.select(*[f"`{c}`" for c in records.columns if c != "_c0"]).distinct()
    purposes = {"business": 1, "pleasure": 2, "students": 3}
    arrivals = distinct.groupBy(F.col("i94addr").alias("state_code")).agg(
        F.count(F.lit(1)).alias("arrivals"), *[F.count_if(F.col("i94visa") == code).alias(name) for name, code in purposes.items()]
    )
    cities = demographics.groupBy("state_code", "city").agg(F.max("total_population").alias("residents"))
    states = cities.groupBy("state_code").agg(F.sum("residents").cast("long").alias("city_residents"))
    rate = F.when(F.col("city_residents") != 0, 1000.0 * F.col("arrivals") / F.col("city_residents"))
    return arrivals.join(states, "state_code", "left").withColumn("arrivals_per_1000", rate)


def overstays_by_citizenship(records: DataFrame) -> DataFrame:
    """Visits, median stay and departures after the permitted date, per citizenship and visa purpose.

    Records that are equal but for their row index count once; only the columns used here and a
    digest of the row are compared. A stay has few different lengths in days, so each group's median is
    exact and its buffer small. The permitted date is eight digits, MMDDYYYY, from the year 1 on; other texts set no limit.
    """
    used = ["i94cit", "i94visa", "arrdate", "depdate", "dtaddto"]
    visits = records.select(*used, *row_digest(records, ["_c0"])).distinct()
    permitted = F.when(F.col("dtaddto").rlike(r"\A[0-9]{4}(?!0000)[0-9]{4}\z"), F.expr("cast(try_to_timestamp(dtaddto, 'MMddyyyy') as date)"))
    limit = F.datediff(permitted, F.lit("1960-01-01").cast("date"))
    return visits.groupBy("i94cit", "i94visa").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("depdate").alias("departed"),
        F.median(F.col("depdate") - F.col("arrdate")).alias("median_days"),
        F.count_if(F.col("depdate") > limit).alias("overstays"),
    )


ROW_KEY = "_row_key"
TRAVELLERS_DDL = (
    "city_code INT, country_code INT, age INT, gender STRING, occupation STRING, birth_year INT, date_to_stay STRING, "
    "INSnum STRING, admission_number BIGINT, admission_class STRING, immigrant_id BIGINT"
)


@contextmanager
def _traveller_table(spark: SparkSession, path: str, buckets: int) -> Iterator[str]:
    """A catalog name for the files at ``path``, which tells Spark that they are bucketed by row digest.

    Only the name is dropped afterwards; the files stay.
    """
    name = f"travellers_{uuid4().hex}"
    columns = f"{TRAVELLERS_DDL}, {ROW_KEY} BINARY"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({ROW_KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def row_key() -> Column:
    """A 128-bit digest of a traveller's ten columns, which tells NULL from every value."""
    text = F.to_json(F.struct(*IMMIGRANT_COLUMNS), {"ignoreNullFields": "false"})
    return F.unhex(F.md5(text)).alias(ROW_KEY)


def refresh_immigrants(spark: SparkSession, table_path: str, batch: DataFrame, buckets: int = 16) -> None:
    """Append to the traveller table at ``table_path`` the batch's rows that
    differ from every stored row and from each other (NULL equal to NULL).

    The table is created when missing and append-only: new ids start above the stored
    maximum, so stored rows and their ids never change, and reloading a batch adds nothing.

    Rows are stored in ``buckets`` by a digest of their ten columns, always the same number for
    one table. A batch is dealt to the same buckets and joined there, so stored rows are neither
    shuffled nor read beyond their digest.
    """
    with _traveller_table(spark, table_path, buckets) as name:
        stored = spark.table(name)
        (base,) = stored.agg(F.coalesce(F.max("immigrant_id") + 1, F.lit(0))).first()
        fresh = new_travellers(batch, stored, buckets)
        fresh = fresh.withColumn("immigrant_id", F.lit(base).cast("long") + F.monotonically_increasing_id())
        fresh.select(*IMMIGRANT_COLUMNS, "immigrant_id", ROW_KEY).write.insertInto(name)


def new_travellers(batch: DataFrame, stored: DataFrame, buckets: int) -> DataFrame:
    """The distinct travellers of ``batch``, with their digests, that the bucketed table ``stored`` lacks."""
    rows = batch.select(*IMMIGRANT_COLUMNS).distinct().select("*", row_key()).repartition(buckets, ROW_KEY)
    return rows.join(stored.select(ROW_KEY), ROW_KEY, "left_anti")


def linked_trips(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write a star of trips and their travellers, airlines and dates below ``out_dir``; return the trips with all they refer to.

    Each dimension holds a row once, NULL equal to NULL. Dates are keyed by their day number. Trips find their
    traveller and airline by a digest of the columns that make one up, so each costs the join one short key.
    Fails when a key leads to no dimension row.
    """
    out = out_dir.rstrip("/")
    parts = {"immigrant": IMMIGRANT_COLUMNS, "airline": ["airline", "flight_num"]}
    clean = clean.select("*", *(F.struct(*columns).alias(f"{name}_row") for name, columns in parts.items()))
    keyed = clean.withColumns({f"_{name}": F.md5(F.to_json(f"{name}_row", {"ignoreNullFields": "false"})) for name in parts})
    for name in parts:
        dimension = surrogate_key(keyed.groupBy(f"_{name}").agg(F.any_value(f"{name}_row").alias("row")), f"{name}_id")
        write_parquet(dimension.select(f"{name}_id", "row.*", f"_{name}"), f"{out}/{name}s")
    days = clean.select(F.explode(F.array("arrival_date", "departure_date")).alias("day")).distinct().where("day is not null")
    epoch = (F.lit("1960-01-01").cast("date"), F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date"))
    inside = F.col("day").between(F.datediff(epoch[1], epoch[0]), F.datediff(epoch[2], epoch[0]))
    write_parquet(days.select("day", F.when(inside, F.date_add(epoch[0], F.col("day").cast("int"))).alias("date")), f"{out}/dates")

    stored = {name: spark.read.parquet(f"{out}/{name}s") for name in (*parts, "date")}
    trips = surrogate_key(keyed.select("arrival_date", "departure_date", *(f"_{name}" for name in parts)), "trip_id")
    for name in parts:
        trips = trips.join(stored[name].select(f"_{name}", f"{name}_id"), f"_{name}", "left").drop(f"_{name}")
    write_parquet(trips, f"{out}/trips")
    trips = spark.read.parquet(f"{out}/trips")
    lost = trips.where("immigrant_id is null or airline_id is null").limit(1).count()
    if lost:
        raise QualityError("a trip refers to no traveller or airline", [])
    for name in parts:
        trips = trips.join(stored[name].drop(f"_{name}"), f"{name}_id")
    for day in ("arrival_date", "departure_date"):
        dates = stored["date"].select(F.col("day").alias(day), F.col("date").alias(f"_{day}"))
        trips = trips.join(dates, day, "left").drop(day).withColumnRenamed(f"_{day}", day)
    return trips.select("trip_id", "immigrant_id", *IMMIGRANT_COLUMNS, "airline_id", "airline", "flight_num", "arrival_date", "departure_date")


def read_immigrants(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored traveller table, without its digests; empty if nothing was ever loaded."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], TRAVELLERS_DDL)
    return spark.read.schema(TRAVELLERS_DDL).parquet(table_path)
