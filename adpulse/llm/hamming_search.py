"""Exact k nearest binary codes by incremental multi-index hashing.

A code of one or more 64-bit words is cut into segments, and a table per segment lists the codes by
their value there.  A search looks up all segment values within radius 0 of the
query's, then 1, and so on.  After radius r in all m tables, every code within
m * (r + 1) - 1 bits has been met; so a query is done when its kth best
distance is no larger.

Codes and queries are dealt into blocks of bounded size; each pair of blocks is
searched in one task, and the best of all code blocks are merged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

CODE_BLOCK = 1 << 14
QUERY_BLOCK = 1 << 12
# Per 64-bit word of a code.
SEGMENTS = 4
_SEGMENT_BITS = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """The signs of a vector's numbers as an array of 64-bit words, the last one filled up with zeros; null for a null vector."""
    bit = lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")) * F.element_at(powers, i + 1)
    powers = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    word = lambda i: F.aggregate(
        F.transform(F.slice(vector, i * 64 + 1, 64), bit), F.lit(0).cast("long"), lambda x, y: x.bitwiseOR(y)
    )
    last = F.greatest(F.ceil(F.size(vector) / 64).cast("int") - 1, F.lit(0))
    return F.when(vector.isNotNull(), F.transform(F.sequence(F.lit(0), last), word))


def _matrix(codes: pa.ChunkedArray, n_words: int) -> np.ndarray:
    """One row of ``n_words`` words per code; shorter codes are filled up with zeros."""
    codes = codes.combine_chunks()
    sizes = codes.value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((len(sizes), n_words), np.uint64)
    out[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = codes.flatten().to_numpy().astype(np.int64).view(np.uint64)
    return out


def _flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(_SEGMENT_BITS), radius)], dtype=np.int64)


def search_block(queries: np.ndarray, codes: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(distances, ids) of each query's ``k`` nearest codes, ties by id; a code is a row of words."""
    places = [(word, _SEGMENT_BITS * s) for word in range(codes.shape[1]) for s in range(SEGMENTS)]
    segments = [((codes[:, word] >> np.uint64(shift)) & np.uint64((1 << _SEGMENT_BITS) - 1)).astype(np.int64) for word, shift in places]
    orders = [np.argsort(values, kind="stable") for values in segments]
    starts = [np.searchsorted(v[o], np.arange((1 << _SEGMENT_BITS) + 1)) for v, o in zip(segments, orders)]
    flips = [_flips(0)]
    out = []
    for query in queries:
        met = np.zeros(0, dtype=np.int64)
        radius = 0
        while True:
            if radius == len(flips):
                flips.append(_flips(radius))
            found = [met]
            for s, (word, shift) in enumerate(places):
                wanted = (int(query[word]) >> shift & ((1 << _SEGMENT_BITS) - 1)) ^ flips[radius]
                low, n = starts[s][wanted], starts[s][wanted + 1] - starts[s][wanted]
                # The rows low, low + 1, ... of every value, in one array.
                found.append(orders[s][np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)])
            met = np.unique(np.concatenate(found))
            distance = np.bitwise_count(codes[met] ^ query).sum(axis=1, dtype=np.int64)
            radius += 1
            covered = len(places) * radius - 1
            if np.count_nonzero(distance <= covered) >= min(k, len(codes)) or radius > _SEGMENT_BITS:
                break
        best = np.lexsort((ids[met], distance))[:k]
        out.append((distance[best], ids[met][best]))
    return out


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``distance`` of the ``k`` codes nearest to each query.

    Both tables have a long ``id`` and a ``code``: a long, or an array of them.  Ties go to the smaller
    id.  Rows with a null id or code are left out; fewer than ``k`` codes give
    fewer rows.  Equal rows count once among the codes and once among the
    queries.  A query that is also among the codes finds itself.
    """
    as_words = lambda rows: F.col("code") if isinstance(rows.schema["code"].dataType, ArrayType) else F.array("code")
    queries, codes = (
        rows.select("id", "code").dropna().select("id", as_words(rows).alias("code")).distinct() for rows in (queries, codes)
    )
    n_query_blocks = -(-queries.count() // QUERY_BLOCK) or 1
    n_code_blocks = -(-codes.count() // CODE_BLOCK) or 1

    def blocks(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        # Both sides need the same type here, or equal blocks would hash to different tasks.
        place = F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own)
        dealt = rows.select("id", "code", place, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))
        # The blocks are small but take long to search, so they must not be packed into few tasks.
        return dealt.repartition(4 * n_own * n_other, "q", "c")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            found = []
        else:
            n_words = max(pc.max(pc.list_value_length(table["code"])).as_py() for table in (asked, held))
            found = search_block(_matrix(asked["code"], n_words), _matrix(held["code"], n_words), held["id"].to_numpy(), k)
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        owners = np.repeat(asked["id"].to_numpy(), [len(d) for d, _ in found]) if found else join([])
        return pa.table({"query_id": owners, "id": join(i for _, i in found), "distance": pa.array(join(d for d, _ in found), pa.int32())})

    pairs = (
        blocks(queries, "q", n_query_blocks, "c", n_code_blocks)
        .groupBy("q", "c")
        .cogroup(blocks(codes, "c", n_code_blocks, "q", n_query_blocks).groupBy("q", "c"))
        .applyInArrow(search, "query_id long, id long, distance int")
    )
    nearest = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "distance")
