"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering.

Each fingerprint is split into bit segments arranged in a ring. If two fingerprints are within Hamming distance ``d``,
there is a start segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / segments``
bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", VLDB 2018). The first matching
segments of such a chain are used as the blocking key. Longer chains then prune the candidate pairs before their full
Hamming distance is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from quarterwatt.llm import documents
from quarterwatt.llm.arrays import map_texts, bind_group_function, run_starts
from quarterwatt.operators.components import connected_components
from quarterwatt.operators.joins import broadcast_if_small, look_up
from quarterwatt.session import staged
from quarterwatt.settings import compute_task_count

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15
# Blocking keys are sized so that a bucket holds at most roughly this many unrelated fingerprints.
EXPECTED_BUCKET_SIZE = 32
ENTRIES_PER_TASK = 200_000
EDGES_PER_BATCH = 1_000_000


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, including duplicates, as a signed long.

    The text is split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles. A text with fewer than ``shingle_words`` words forms a single shingle. A text that
    is null or has no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return map_texts(fingerprint_batch, coalesce(text, lit("")).cast("binary"), "long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are connected components, with an edge between fingerprints that differ in at most ``max_distance`` bits.
    Texts that are null or have no words share the fingerprint 0. Duplicate rows are preserved, and fingerprints with
    the same minimum id form one group. A row with a null id adds no edges: it is assigned to the group containing its
    exact fingerprint, or gets null if there is none. Other columns are ignored, and empty input produces empty output.
    Texts are never truncated.
    """
    fingerprints = docs.select(
        documents.doc_id(), fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(staged(fingerprints, "fingerprints"), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, with all its columns.

    Ties are broken by the hash of the whole row. Rows with neither an id nor a group are deduplicated by
    fingerprint.
    """
    row_key = documents.row_key()
    simhash = fingerprint(col("text"), shingle_words)
    fingerprints = docs.select(
        row_key.alias("key"), documents.doc_id(), simhash.alias("fingerprint")
    )
    groups = group_fingerprints(staged(fingerprints, "fingerprints"), max_distance)
    canonical_keys = (
        groups.where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("key", "doc_id", "fingerprint")
        .agg(F.count("*").alias("copies"))
        .groupBy("doc_id", when(isnull("doc_id"), col("fingerprint")))
        .agg(
            F.min("key.content").alias("content"),
            min_by("copies", "key.content").alias("copies"),
        )
    )
    key_col = documents.temp_column_name(docs, "key")
    canonical_keys = staged(
        canonical_keys.select(struct("doc_id", "content").alias(key_col), "copies"),
        "kept-documents",
    )
    unique_keys, duplicate_keys = (
        canonical_keys.where(condition).select(key_col)
        for condition in ("copies = 1", "copies > 1")
    )

    keyed_docs = docs.withColumn(key_col, row_key)
    unique_docs = keyed_docs.join(unique_keys, key_col, "semi").drop(key_col)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _deduplicate_by_key(
            keyed_docs.join(
                broadcast_if_small(duplicate_keys, row_bytes=48), key_col, "semi"
            ),
            key_col,
        )
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, tile_size: int = 500
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and ``fingerprint`` columns. The input is scanned twice.

    Fingerprints are deduplicated before the search. A bucket with more than ``tile_size`` distinct fingerprints is
    split into tiles, and every pair of tiles is compared separately, so no candidate pair is missed. Tasks emit
    spanning trees instead of all matching pairs.
    """
    rows_with_id = df.where(isnotnull("doc_id"))
    nodes = staged(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprint-classes",
    )
    components = connected_components(
        _find_similarity_edges(nodes, _Ring(max_distance), tile_size), "node", "root"
    )
    component_ids = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return look_up(df, component_ids, "fingerprint")


@dataclass(frozen=True)
class _Ring:
    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    @property
    def segments(self) -> int:
        """The minimum segment count for which a viable chain must begin with two matching segments."""
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain_mask(self, start: int, length: int) -> int:
        return sum(
            1 << bit
            for bit in range(BITS)
            if (bit * self.segments // BITS - start) % self.segments < length
        )

    def keys(self, n_fingerprints: int) -> list[tuple[int, int]]:
        """Return a blocking key for each mismatch pattern that keeps a chain within its distance thresholds.

        Each key holds the chain's start segment and the bitmask of its first matching segments.
        """
        key_bits = (n_fingerprints // EXPECTED_BUCKET_SIZE).bit_length()
        key_segments = min(
            max(2, -(-key_bits * self.segments // BITS)),
            self.segments - self.max_distance,
        )

        def generate_masks(
            start: int, length: int, mismatches: int, mask: int
        ) -> Iterator[int]:
            if length - mismatches == key_segments:
                yield mask
                return
            yield from generate_masks(
                start, length + 1, mismatches, mask | self.chain_mask(start + length, 1)
            )
            if mismatches < self.budget(length + 1):
                yield from generate_masks(start, length + 1, mismatches + 1, mask)

        return [
            (start, mask)
            for start in range(self.segments)
            for mask in generate_masks(start, 0, 0, 0)
        ]

    def chain_filters(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, threshold)`` for the longest chain at each nonzero threshold below ``max_distance``.

        The masks are indexed by start segment.
        """
        max_lengths = {
            self.budget(length): length for length in range(1, self.segments)
        }
        return [
            (
                np.array(
                    [self.chain_mask(start, length) for start in range(self.segments)],
                    np.uint64,
                ),
                threshold,
            )
            for threshold, length in max_lengths.items()
            if threshold
        ]


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key. Unlike a window function, partial aggregation reduces hot keys before the shuffle."""
    packed = df.select(key_col, struct("*").dropFields(key_col).alias("row"))
    row_hash = xxhash64(to_json(col("row").withField("text", isnull("row.text"))))
    return (
        packed.groupBy(key_col)
        .agg(min_by("row", row_hash).alias("row"))
        .select("row.*")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_similarity_edges(nodes: DataFrame, ring: _Ring, tile_size: int) -> DataFrame:
    n_fingerprints = nodes.count()
    blocking_keys = ring.keys(n_fingerprints)
    buckets = [
        struct(
            lit(start).alias("start"),
            xxhash64(
                lit(key_index), col("fingerprint").bitwiseAND(_to_signed_int64(mask))
            ).alias("bucket"),
        )
        for key_index, (start, mask) in enumerate(blocking_keys)
    ]
    entries = nodes.select("node", "fingerprint", inline(array(*buckets)))

    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_buckets = staged(tile_counts.where(col("tiles") > 1), "crowded-buckets")
    n_replicated = tile_size * (
        skewed_buckets.agg(F.sum(col("tiles") * col("tiles"))).first()[0] or 0
    )
    n_tasks = compute_task_count(
        nodes.sparkSession,
        n_fingerprints * len(blocking_keys) + n_replicated,
        ENTRIES_PER_TASK,
    )

    n_tiles = coalesce("tiles", lit(1))
    tile_id = pmod(xxhash64("fingerprint"), n_tiles)
    cell = xxhash64(
        "bucket", least(tile_id, "other_tile"), greatest(tile_id, "other_tile")
    )
    return (
        look_up(entries, broadcast_if_small(skewed_buckets, row_bytes=48), "bucket")
        .withColumn("other_tile", explode(sequence(lit(0).cast("long"), n_tiles - 1)))
        .select("node", "fingerprint", "start", cell.alias("cell"))
        .withColumn("task", pmod("cell", lit(n_tasks)))
        .groupBy("task")
        .applyInArrow(
            bind_group_function(_find_edges_in_cells, ring), "node long, root long"
        )
    )


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> BITS - 1 << BITS)


def _find_edges_in_cells(ring: _Ring, entries: pa.Table) -> pa.Table:
    """Compare all pairs of entries within each cell, one row offset at a time, vectorised across cells."""
    entries = entries.sort_by("cell")
    fingerprints = entries["fingerprint"].to_numpy().view(np.uint64)
    starts = entries["start"].to_numpy()
    nodes, node_indices = np.unique(entries["node"].to_numpy(), return_inverse=True)
    bounds = np.append(run_starts(entries["cell"].to_numpy()), len(entries))
    cell_ends = np.repeat(bounds[1:], np.diff(bounds))

    filters = ring.chain_filters()
    roots = np.arange(len(nodes))
    pending_edges = []
    n_pending = 0
    active = np.arange(len(entries))
    for offset in count(1):
        left = active = active[active + offset < cell_ends[active]]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, threshold in filters:
            is_candidate = (
                np.bitwise_count(diff_bits & masks[starts[left]]) <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        pending_edges.append(node_indices[np.stack([left, left + offset])])
        n_pending += len(left)
        if n_pending > EDGES_PER_BATCH or not len(active):
            roots = _union_components(roots, np.concatenate(pending_edges, axis=1))
            pending_edges = []
            n_pending = 0
        if not len(active):
            is_non_root = nodes != nodes[roots]
            return pa.table(
                {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
            )


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``edges`` using union-find with full path compression.

    On both input and output, every node points directly to the minimum node of its component.
    """
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
