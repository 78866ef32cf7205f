"""Country reference data, delivered as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTRY_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("surface_area", T.DoubleType()),
    T.StructField("indep_year", T.IntegerType()),
    T.StructField("population", T.LongType()),
    T.StructField("life_expectancy", T.DoubleType()),
    T.StructField("gnp", T.DoubleType()),
    T.StructField("government_form", T.StringType()),
    T.StructField("capital", T.StringType()),
])


def read_countries_jsonl(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Country records, one JSON object per line, read with the declared schema."""
    return spark.read.schema(COUNTRY_SCHEMA).json(paths)


def write_countries_jsonl(df: DataFrame, path: str) -> None:
    df.select(*[f.name for f in COUNTRY_SCHEMA.fields]).write.json(path)
