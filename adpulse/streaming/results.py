"""A queryable result table fed by a streaming aggregate.

Complete-mode aggregates hand every micro-batch the whole current result.  Each
is written with ``foreachBatch`` to ``<root>/batch=<id>/attempt=<uuid>``; a
reader takes the highest batch id.  A micro-batch that is re-run after a
failure writes the same rows again under a new attempt, so writes are
idempotent without overwriting anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.sources.files import HadoopFiles


def result_writer(root: str, finish=None):
    """A ``foreachBatch`` function that publishes each micro-batch's full result.

    ``finish`` (optional) maps the raw aggregate to the published columns.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        # The letter prefix keeps the attempt id a string under partition discovery.
        out.write.parquet(f"{root}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    return write


def read_result(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest published result under ``root``.

    Only attempts whose write committed (Spark's ``_SUCCESS`` marker) count, so
    a micro-batch interrupted while publishing is never read.  Before the first
    micro-batch has been published the result is empty, with ``schema`` when
    given.
    """
    files = HadoopFiles(spark, root)
    batches = sorted(
        (int(n.split("=", 1)[1]) for n in files.names(root) if n.startswith("batch=")), reverse=True
    )
    for batch in batches:
        folder = f"{root}/batch={batch}"
        done = sorted(
            a for a in files.names(folder) if a.startswith("attempt=") and "_SUCCESS" in files.names(f"{folder}/{a}")
        )
        if done:
            reader = spark.read.schema(schema) if schema is not None else spark.read
            return reader.parquet(f"{folder}/{done[0]}")
    if schema is None:
        raise FileNotFoundError(f"no result has been published under {root}")
    return spark.createDataFrame([], schema)
