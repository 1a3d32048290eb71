"""Runs that agree with each other, and comparisons that stop early."""

from __future__ import annotations

import random

import numpy as np
from skein.llm.simhash import undecided, within_distance


def test_far_fingerprints_are_abandoned():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**63, 130).astype(np.uint64)
    prints[70] = prints[3] ^ np.uint64(0b101)
    want = np.array([[int(a ^ b).bit_count() <= 3 for b in prints] for a in prints])
    assert (within_distance(prints, 3) == want).all() and want.sum() == 132
    assert (within_distance(prints[:60], 3) == np.eye(60, dtype=bool)).all()
    # Three queries: over against all but itself, still open against another, and over against all.
    own = np.array([[1], [2], [4]], np.uint64)
    over = ~np.array([[1], [3], [0]], np.uint64)
    assert undecided(over, own).tolist() == [False, True, False]
