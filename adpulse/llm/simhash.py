"""SimHash near-duplicates, with candidates pruned by the pigeonring principle.

A 64-bit fingerprint is cut into segments on a ring.  If two fingerprints
differ in at most ``distance`` bits, then from some segment on, the first l
segments differ in at most ``l * distance / segments`` bits together, for every
l.  The longest chain whose budget is below one bit must be equal, which makes
it a join key; the longer chains prune the pairs before the full comparison.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import with_arrow_columns
from adpulse.llm.components import connected_components
from adpulse.session import stored

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 2
SEGMENTS = 7
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 if it has no words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), dtype=np.uint64)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the ``fingerprint`` (a long) of its column ``text``; null and empty texts get 0."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        prints = (fingerprint(text.as_py(), shingle_words) for text in batch.column("text"))
        return [pa.array(np.fromiter(prints, dtype=np.uint64, count=batch.num_rows).view(np.int64))]

    return with_arrow_columns(docs, "fingerprint long", lambda: compute)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chain_masks(segments: int) -> list[list[int]]:
    """``[start][l - 1]``: the bits of the l segments from ``start`` on, around the ring."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    single = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
    return [
        [_signed(sum(single[(start + i) % segments] for i in range(length))) for length in range(1, segments + 1)]
        for start in range(segments)
    ]


def _within_budgets(start: Column, difference: Column, distance: int, masks: list[list[int]]) -> Column:
    """Whether every chain from segment ``start`` on keeps to its share of ``distance``."""
    n = len(masks)

    def keeps(chains: list[int]) -> Column:
        tests = [
            F.bit_count(difference.bitwiseAND(F.lit(mask))) <= length * distance // n
            for length, mask in enumerate(chains, 1)
            if length * distance >= n
        ]
        return reduce(lambda x, y: x & y, tests)

    return reduce(lambda x, y: x | y, [(start == i) & keeps(chains) for i, chains in enumerate(masks)])


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints reachable by steps of ``distance`` (1 or 2) bits.

    ``prints`` has distinct non-null longs in ``fingerprint``.  Where a chain
    key is shared by few fingerprints, all its pairs are compared.  In a crowd,
    comparing each pair would grow with the square of its size; there, each
    fingerprint names itself and the 64 values one bit away, and those naming
    the same value are linked.  Two such fingerprints differ in at most 2 bits,
    and any two that do name a common value, so no link is lost.
    """
    if distance not in (1, 2) or segments <= distance:
        raise ValueError("distance must be 1 or 2, and below the number of segments")
    masks = _chain_masks(segments)
    equal = -(-segments // distance) - 1
    keyed = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(chains[equal - 1])) for chains in masks])).alias(
            "start", "key"
        ),
    )
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(keyed.join(shared, ["start", "key"]), "chains")
    crowd = 2 * (BITS + 1)

    few = members.where(F.col("n") <= crowd).drop("n")
    pairs = (
        few.withColumnRenamed("fingerprint", "a")
        .join(few.withColumnRenamed("fingerprint", "b"), ["start", "key"])
        .where("a < b")
        .where(_within_budgets(F.col("start"), F.col("a").bitwiseXOR(F.col("b")), distance, masks))
        .select("a", "b")
    )
    flips = F.array(*[F.lit(_signed(1 << bit)) for bit in range(BITS)], F.lit(0))
    named = (
        members.where(F.col("n") > crowd)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(flips).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("name"))
    )
    # At most 65 fingerprints lie within one bit of a value, so these lists are short.
    groups = named.groupBy("name").agg(F.sort_array(F.collect_set("fingerprint")).alias("near")).where("size(near) > 1")
    stars = groups.select(F.col("near")[0].alias("a"), F.explode("near").alias("b")).where("a < b")
    if distance == 1:
        stars = named.where("flip <> 0").select(F.col("name").alias("a"), F.col("fingerprint").alias("b")).join(
            prints.select(F.col("fingerprint").alias("a")), "a", "left_semi"
        )
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, key: str = "doc_id"
) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the least ``key`` among the rows that can be reached by
    steps of at most ``distance`` differing fingerprint bits, the row itself
    included.  Null and empty texts share fingerprint 0.  Rows without a key
    take part in linking but never name a group; a group of such rows only has
    a null ``component_id``.  Repeated rows stay repeated.
    """
    rows = stored(with_fingerprints(docs.select(key, "text"), shingle_words).select(key, "fingerprint"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("least")), "prints")
    linked = connected_components(link_fingerprints(prints.select("fingerprint"), distance))
    linked = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint")
    names = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    moved = linked.join(names, "component").select("fingerprint", "component_id")
    own = prints.join(moved, "fingerprint", "left_anti").select("fingerprint", F.col("least").alias("component_id"))
    return rows.join(own.unionByName(moved), "fingerprint").select(key, "fingerprint", "component_id")
