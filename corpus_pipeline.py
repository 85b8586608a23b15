"""From raw documents to sharded training text.

Each stage takes the documents that the stage before it kept.  ``run`` stores
every stage's result under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontamination, mixing, sharding, simhash, toxicity
from adpulse.llm.common import read_table
from adpulse.session import stored


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# The columns that the stages read.
READ = ("doc_id", "text", "source")


def with_columns_kept(stage: Stage) -> Stage:
    """``stage`` over documents whose other columns have reserved names meanwhile, so that no working column replaces one."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        reserved = {name: f"__document_{name}" for name in docs.columns if name not in READ}
        kept = stage(spark, docs.withColumnsRenamed(reserved), data_dir)
        return kept.withColumnsRenamed({new: name for name, new in reserved.items()})

    return run_stage


@with_columns_kept
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(docs.columns)


@with_columns_kept
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least id, or one such row if ids repeat or are null."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.withColumn("__place", place), "numbered-documents")
    groups = simhash.near_duplicate_groups(rows, key="__place")
    others = groups.where("__place.row <> component_id.row").select(F.col("__place.row").alias("__other"))
    return rows.join(others, F.col("__place.row") == F.col("__other"), "left_anti").select(docs.columns)


@with_columns_kept
def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark text makes up less than a twentieth."""
    found = decontamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


@with_columns_kept
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.repeat_rows(mixing.mix_sources(docs)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard of 16 that each belongs to."""
    return sharding.assign_shards(docs, "doc_id", 16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
