"""Readers for the raw input tables stored as Parquet.

Each input has a declared schema. Codes and dates of the dose records are read
as text on purpose: a zero-padded code under an integer schema would silently
turn into NULL, and the validation step needs the raw text for its quarantine
table. The wide case table has one column per region key, so its schema is
checked rather than declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOSE_RECORDS_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("prefecture", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("medical_worker", T.BooleanType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

MUNICIPAL_DOSE_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("count", T.LongType()),
])

REGIONS_SCHEMA = T.StructType([
    T.StructField("region_name", T.StringType()),
    T.StructField("region_key", T.StringType()),
    T.StructField("region_code", T.StringType()),
])

POPULATION_SHEET_SCHEMA = T.StructType([
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("pref_name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("persons", T.LongType()),
    T.StructField("households", T.LongType()),
])

# The 21 five-year age bands of the census workbook, in age order.
BAND_COLUMNS = [f"age_{lo:02d}_{lo + 4:02d}" for lo in range(0, 100, 5)] + ["age_100_up"]

CENSUS_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("pref_name", T.StringType()),
        T.StructField("muni_name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in BAND_COLUMNS]
)

SCHEMAS = {
    "dose_records": DOSE_RECORDS_SCHEMA,
    "municipal_dose_records": MUNICIPAL_DOSE_RECORDS_SCHEMA,
    "regions": REGIONS_SCHEMA,
    "population_sheet": POPULATION_SHEET_SCHEMA,
    "census_sheet": CENSUS_SHEET_SCHEMA,
}

# Columns of the wide case table that are not region values.
CASE_DAY_COLUMN = "Date"
CASE_FILE_COLUMN = "source_file"
NATIONAL_KEY = "ALL"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    if name == "case_releases":
        return read_case_releases(spark, table_path(folder, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_case_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide case table and check that every value column is integral."""
    df = spark.read.parquet(path)
    fields = {f.name: f.dataType for f in df.schema.fields}
    for required in (CASE_DAY_COLUMN, CASE_FILE_COLUMN):
        if not isinstance(fields.get(required), T.StringType):
            raise ValueError(f"case table needs a string column {required!r}")
    for name, dtype in fields.items():
        if name in (CASE_DAY_COLUMN, CASE_FILE_COLUMN):
            continue
        if not isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
            raise ValueError(f"case column {name!r} is {dtype.simpleString()}, expected an integer type")
    return df


def case_value_columns(df: DataFrame) -> list[str]:
    """The region value columns of a wide case table (``ALL`` and one per region key)."""
    return [c for c in df.columns if c not in (CASE_DAY_COLUMN, CASE_FILE_COLUMN)]


class Inputs:
    """Lazy access to the input tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name == "case_releases":
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
