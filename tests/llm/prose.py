"""Made-up text for the tests."""

from __future__ import annotations

import random


def prose(seed, n=60):
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
