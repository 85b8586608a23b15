"""Helpers shared by the text operators: tables, ASCII-only casing, Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` does exactly that on pure ASCII and is much faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def with_arrow_columns(
    df: DataFrame, added: str, prepare: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """``df`` with the columns of the DDL string ``added``, computed per Arrow batch.

    ``prepare`` runs once per task and returns the function that maps a record
    batch to the new columns.  Columns of ``df`` whose names clash with new
    ones are replaced.
    """
    new = StructType.fromDDL(added)
    kept = [name for name in df.columns if name not in new.names]
    schema = StructType([df.schema[name] for name in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in kept] + compute(batch), names=kept + new.names
                )

    return df.mapInArrow(run, schema)
