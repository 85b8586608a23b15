"""Typed readers for the ad log and the daily snapshot.

Schemas are always declared, never inferred.  Parquet is the storage format of
choice: the reader prunes columns and pushes filters into the scan.  CSV readers
exist for the raw exports, which bind columns by position and turn unparsable
values into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.schemas import AD_REQUESTS_SCHEMA, AD_VIEWS_SCHEMA, LINES_SCHEMA, PLAYER_DAYS_SCHEMA
from adpulse.sources.csv_lines import parse_value_sql
from adpulse.sources.files import HadoopFiles


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ad_views(spark: SparkSession, path: str) -> DataFrame:
    """The ad log from Parquet with the declared five-column schema."""
    return spark.read.schema(AD_VIEWS_SCHEMA).parquet(path)


def read_player_days(spark: SparkSession, path: str) -> DataFrame:
    """The daily snapshot from Parquet with the declared 44-column schema."""
    return spark.read.schema(PLAYER_DAYS_SCHEMA).parquet(path)


def read_ad_requests(spark: SparkSession, path: str) -> DataFrame:
    """The ad server's log from Parquet: one row per request for an ad."""
    return spark.read.schema(AD_REQUESTS_SCHEMA).parquet(path)


def read_ad_view_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of the ad-log CSV export (file_name, line_no, line)."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_player_day_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of the snapshot CSV export (file_name, line_no, line)."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def _csv(spark: SparkSession, path: str, schema) -> DataFrame:
    # Header skipped, columns bound by position, and spaces kept: reward reasons
    # and country names are space-sensitive.  Fields are read as text and then
    # parsed, so that whole numbers written as decimals (``12.0``) are not lost.
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    fields = (
        spark.read.schema(text)
        .options(
            header=True,
            encoding="UTF-8",
            mode="PERMISSIVE",
            enforceSchema=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )
    whole = {f.name for f in schema.fields if isinstance(f.dataType, T.IntegerType)}
    return fields.selectExpr(
        *[
            f"try_cast({parse_value_sql(f.name, T.LongType())} AS INT) AS {f.name}"
            if f.name in whole
            else f"{parse_value_sql(f.name, f.dataType)} AS {f.name}"
            for f in schema.fields
        ]
    )


def read_ad_views_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ad log from UTF-8 CSV files with a header line."""
    return _csv(spark, path, AD_VIEWS_SCHEMA)


def read_player_days_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily snapshot from UTF-8 CSV files with a header line."""
    return _csv(spark, path, PLAYER_DAYS_SCHEMA)


def _stream_path(spark: SparkSession, path: str) -> str:
    # A file stream watches a folder (or a glob); a single file is watched
    # through a glob that matches only itself.
    if not any(ch in path for ch in "*?[{") and HadoopFiles(spark, path).is_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/[{name[0]}]{name[1:]}"
    return path


def stream_ad_views(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The ad log as a stream of Parquet files landing in ``path``."""
    reader = spark.readStream.schema(AD_VIEWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def stream_player_days(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The daily snapshot as a stream of Parquet files landing in ``path``."""
    reader = spark.readStream.schema(PLAYER_DAYS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))
