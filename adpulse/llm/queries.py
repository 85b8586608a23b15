"""The text operators applied to the tables of a data folder, with digests of their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    decontamination,
    hamming_search,
    language,
    line_dedup,
    mixing,
    pii,
    sharding,
    simhash,
    suffix_tree,
    toxicity,
)
from adpulse.llm.common import read_table


def _id_remainder(divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: splits documents into parts that never change."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a suffix tree that six sevenths of them trained."""
    held_out = F.coalesce(_id_remainder(7) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tree = suffix_tree.fit_suffix_tree(docs.where(~held_out))
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes.where("id % 20 = 0"), codes, k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document after losing the lines that at least ten documents hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labels."""
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards by their id, numbered within each."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = sharding.number_in_shards(sharding.assign_shards(docs, "doc_id", 16))
    return rows.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda span: span["strict"])
    kinds = F.transform(strict, lambda span: span["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(pii.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(pii.spans_text(strict), 256).alias("base_sha256"),
        pii.spans_text(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the least id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of them."""
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score")
    )
