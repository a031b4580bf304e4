"""Suffix sorting to a given depth by bucket-pointer refinement.

The method is from Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from quarterwatt.llm.arrays import byte_ngrams, run_starts

# Suffixes are initially bucketed by their leading q-gram of this many bytes.
INITIAL_DEPTH = 8


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based start position of each suffix's bucket in the suffix array.

    Two suffixes of at least ``depth`` bytes share a pointer if and only if their first ``depth`` bytes match. A bucket
    is refined by sorting its suffixes on the pointers at later offsets. Each pass uses the pointers updated by the
    previous one, so the depth doubles without rereading the text. Singleton buckets are skipped in later passes.
    """
    pointers = np.zeros(len(data) + depth, np.int32)
    suffixes = np.arange(len(data), dtype=np.int32)
    tied_slots = _refine_buckets(
        suffixes, pointers, suffixes.copy(), byte_ngrams(data, ">u8")
    )
    sorted_depth = INITIAL_DEPTH
    while sorted_depth < depth and len(tied_slots):
        offset = min(sorted_depth, depth - sorted_depth)
        members = suffixes[tied_slots]
        sort_keys = (
            pointers[members].astype(np.int64) << 32 | pointers[members + offset]
        )
        tied_slots = _refine_buckets(suffixes, pointers, tied_slots, sort_keys)
        sorted_depth += offset
    return pointers[: len(data)]


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, slots: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Sort the given suffix array slots and update the pointers in place, then return the slots that are still tied."""
    order = np.argsort(sort_keys)
    suffixes[slots] = members = suffixes[slots][order]
    starts = run_starts(sort_keys[order])
    sizes = np.diff(starts, append=len(slots))
    pointers[members] = np.repeat(slots[starts] + 1, sizes)
    return slots[np.repeat(sizes > 1, sizes)]
