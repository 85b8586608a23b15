"""Fingerprints and groups agree with direct computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from adpulse.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, distance):
    """The least index that each fingerprint reaches, by union over all pairs."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \n", "One", "one TWO", "É b  c\td", "a b c " * 50, "x " * 70000):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [1, 2])
def test_links_connect_what_all_pairs_connect(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)]
    near = [c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(4)]
    # A crowd that shares its chain keys: one centre with bits flipped in few places.
    crowd = [centres[0] ^ sum({1 << rng.randrange(12) for _ in range(6)}) for _ in range(500)]
    prints = sorted({simhash._signed(p) for p in centres + near + crowd})
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    want = reachable([p % (1 << 64) for p in prints], distance)
    assert [found.get(p, p) for p in prints] == [prints[g] for g in want]


def test_groups_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (None, text), (9, None), (8, ""), (7, "alone here now"), (None, "nobody owns this")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()), key=repr)
    assert found == sorted([(5, 3), (3, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (None, None)], key=repr)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
