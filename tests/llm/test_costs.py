"""What the training-data operators write to disk and how long their inner steps take.

All texts here are made up for the tests.
"""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import xxhash
from skein.llm.passage_dedup import SEED_WORDS, WINDOW, seeds
from skein.llm.token_alignment import shared_ends


def seconds(run) -> float:
    times = []
    for _ in range(5):
        start = time.process_time()
        run()
        times.append(time.process_time() - start)
    return min(times)


def test_seeds_are_found_faster_than_window_by_window():
    words = np.random.default_rng(2).integers(0, 2**63, 200_000).astype(np.uint64)
    hashes = np.random.default_rng(3).integers(0, 2**63, len(words) - SEED_WORDS + 1).astype(np.uint64)

    each_window = lambda: np.unique(np.lib.stride_tricks.sliding_window_view(hashes, WINDOW).argmin(axis=1) + np.arange(len(hashes) - WINDOW + 1))
    assert seconds(lambda: seeds(words)) < seconds(each_window)


def test_shared_ends_are_found_faster_than_one_by_one():
    rng = np.random.default_rng(4)
    first, second = (np.append(np.flatnonzero(rng.random(200_000) < 0.25) + 1, 200_001) for _ in range(2))
    lists = first.tolist(), second.tolist()

    def one_by_one() -> list[list[int]]:
        shared = {*lists[0]} & {*lists[1]}
        return [[i for i, end in enumerate(ends, 1) if end in shared] for ends in lists]

    assert [ends.tolist() for ends in shared_ends(first, second)] == one_by_one()
    assert seconds(lambda: shared_ends(first, second)) < seconds(one_by_one)
