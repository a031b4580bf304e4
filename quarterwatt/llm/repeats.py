"""Deduplicate exact substrings across documents using a suffix array partitioned into q-gram buckets.

A *window* is the first ``min_bytes`` of a suffix, and its *anchor* (minimizer) is its q-gram with the smallest hash.
Equal windows have equal anchors, so anchors partition the suffixes into buckets that can be sorted independently.
Adjacent windows usually share an anchor and are shuffled together as one *segment* of text.

Documents are partitioned into blocks and buckets into shards, each a few megabytes. They exchange packed arrays:

1. Shards count the segments in each bucket. Most buckets have only one and need no further processing.
2. Blocks send the segments of the remaining buckets. Each shard sorts their suffixes by bucket-pointer refinement
   and reports which windows also occur in an earlier document.
3. Blocks remove those windows.

Hashes only determine where a window is sorted. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from quarterwatt.llm import documents
from quarterwatt.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    flatten_bytes,
    byte_ngrams,
    to_list_array,
    lengths_to_offsets,
    run_indices,
    bind_group_function,
    positions_in_runs,
    run_starts,
)
from quarterwatt.llm.bucket_pointers import INITIAL_DEPTH, compute_bucket_pointers
from quarterwatt.operators.joins import broadcast_if_small
from quarterwatt.session import staged
from quarterwatt.settings import compute_task_count

# The response for each segment is a 32-bit mask with one bit per window.
WINDOWS_PER_SEGMENT = 32
# These batch sizes limit the size of a block's temporary arrays.
SEGMENTS_PER_BATCH = 200_000
WINDOWS_PER_BATCH = 2**15
# An odd multiplier that mixes bits well: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_DOC_ID = np.iinfo(np.int64).max
# Identical rows hash to the same block, so ids with more rows than this are partitioned by a generated row id instead.
MAX_HASHED_ROWS_PER_ID = 4

FINISHED, SHARED, CROWDED = range(3)
# Blocks send their segments in numbered parts. This part number is reserved for the bucket count step.
BUCKET_COUNT_PART = -1

ADDRESS_SCHEMA = "block long, part long, shard long"
CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 * 2**20,
    max_bucket_size: int = 10_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (UTF-8 offsets, end
    exclusive) and the remaining bytes in ``kept``, which is binary because a span may split a multi-byte character.
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty. Repeats within a text or between rows with the same id are not removed. Null ids
    sort last. Other columns are ignored, and empty input gives empty output. Texts of any length are processed in
    full, and their suffixes are distributed like any others.

    ``block_bytes`` is the target amount of text per task step. Buckets with more than ``max_bucket_size`` segments
    are repartitioned by window across all shards to avoid skew. Neither setting affects the result.
    """
    if min_bytes < INITIAL_DEPTH:
        raise ValueError(f"min_bytes must be at least {INITIAL_DEPTH}")
    n_shards = compute_task_count(
        docs.sparkSession, documents.count_text_bytes(docs), block_bytes
    )
    layout = _Layout(min_bytes, n_shards, max_bucket_size)
    texts_df = docs.select(
        documents.doc_id(), documents.text().cast("binary").alias("text")
    )
    # All three steps reuse the same shuffle of the texts.
    blocks = _assign_blocks(texts_df, n_shards).groupBy("block")

    def apply_per_shard(requests: DataFrame, handler) -> DataFrame:
        return requests.groupBy("shard").applyInArrow(
            bind_group_function(handler, layout), f"{ADDRESS_SCHEMA}, answers binary"
        )

    buckets_df = blocks.applyInArrow(
        bind_group_function(_list_buckets, layout),
        f"{ADDRESS_SCHEMA}, tags binary, sizes binary",
    )
    bucket_states_df = apply_per_shard(buckets_df, _count_buckets)
    segments_df = blocks.cogroup(bucket_states_df.groupBy("block")).applyInArrow(
        partial(_emit_segments, layout),
        f"{ADDRESS_SCHEMA}, windows binary, first_ids binary, text binary",
    )
    responses_df = bucket_states_df.unionByName(
        apply_per_shard(segments_df, _find_duplicate_windows)
    )
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        partial(_remove_block_repeats, layout), CLEANED_SCHEMA
    )


def _assign_blocks(texts_df: DataFrame, n_blocks: int) -> DataFrame:
    """Add a ``block`` column that is stable across recomputation and also spreads duplicate rows across blocks."""

    def assign_by_hash(rows: DataFrame, *keys: Column | str) -> DataFrame:
        return rows.withColumn("block", pmod(xxhash64(*keys), lit(n_blocks)))

    id_hash = xxhash64("doc_id")
    counts_df = texts_df.groupBy(id_hash.alias("id_hash")).count()
    skewed_ids_df = staged(
        counts_df.where(col("count") > MAX_HASHED_ROWS_PER_ID).select("id_hash"),
        "crowded-ids",
    )
    if skewed_ids_df.isEmpty():
        return assign_by_hash(texts_df, "doc_id", "text")

    skewed_ids_df = broadcast_if_small(skewed_ids_df, row_bytes=16)
    join_condition = id_hash == col("id_hash")
    skewed_rows_df = staged(
        assign_by_hash(
            texts_df.join(skewed_ids_df, join_condition, "semi"),
            monotonically_increasing_id(),
        ),
        "crowded-rows",
    )
    return assign_by_hash(
        texts_df.join(skewed_ids_df, join_condition, "anti"), "doc_id", "text"
    ).unionByName(skewed_rows_df)


@dataclass(frozen=True)
class _Layout:
    width: int
    shards: int
    max_bucket_size: int

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * HASH_MULTIPLIER >> 32) % self.shards).astype(np.int64)


@dataclass(frozen=True)
class _Segments:
    """A batch of segments from one block. Duplicates are sent once, with their minimum document id."""

    starts: np.ndarray
    windows: np.ndarray
    doc_ids: np.ndarray
    # ``sent`` indexes the distinct segments in shard order. ``stand_ins`` maps every segment to its entry in ``sent``.
    sent: np.ndarray
    shards: np.ndarray
    stand_ins: np.ndarray
    sent_text: np.ndarray


class _Block:
    """Documents concatenated in id order and split into runs of windows that share a bucket."""

    def __init__(self, layout: _Layout, rows: pa.Table):
        # Every step needs the same row order, regardless of shuffle order.
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.layout = layout
        self.number = rows["block"][0].as_py()
        self.given_ids = rows["doc_id"]
        self.data, self.offsets = flatten_bytes(rows["text"])

        anchor_changes, anchors = _find_anchor_changes(self.data, layout.width)
        window_ends = np.maximum(self.offsets[:-1], self.offsets[1:] - layout.width + 1)
        boundaries = np.sort(
            np.concatenate([anchor_changes, self.offsets, window_ends])
        )
        boundaries = boundaries[run_starts(boundaries)]
        row_idx = np.searchsorted(self.offsets, boundaries[:-1], "right") - 1
        has_full_window = boundaries[:-1] < window_ends[row_idx]
        self.starts = boundaries[:-1][has_full_window]
        self.windows = np.diff(boundaries)[has_full_window]
        self.doc_ids = self.given_ids.fill_null(MAX_DOC_ID).to_numpy()[
            row_idx[has_full_window]
        ]

        # A bucket key combines the shard and a 32-bit tag. Collisions are harmless: the anchors just share a bucket.
        anchors = anchors[np.searchsorted(anchor_changes, self.starts, "right") - 1]
        bucket_keys = layout.shard_of(anchors) << 32 | anchors.astype(np.uint32)
        self.buckets, self.bucket_of_run, self.sizes = np.unique(
            bucket_keys, return_inverse=True, return_counts=True
        )

    def open_stretches(self, answers: pa.Table) -> Iterator[_Segments]:
        """Yield the segments of unfinished buckets in batches. Always yields at least one batch, possibly empty."""
        states = _read_responses(answers, BUCKET_COUNT_PART)[self.bucket_of_run]
        strides = np.where(states == CROWDED, 1, WINDOWS_PER_SEGMENT)
        segment_counts = np.where(states == FINISHED, 0, -(-self.windows // strides))
        for batch in list(chunk_by_size(segment_counts, SEGMENTS_PER_BATCH)) or [
            slice(0, 0)
        ]:
            run_idx = batch.start + run_indices(segment_counts[batch])
            offsets = positions_in_runs(segment_counts[batch]) * strides[run_idx]
            window_counts = np.minimum(
                strides[run_idx], self.windows[run_idx] - offsets
            )
            yield self._combined(
                run_idx,
                self.starts[run_idx] + offsets,
                window_counts,
                states[run_idx] == CROWDED,
            )

    def _combined(
        self,
        run_idx: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        is_skewed: np.ndarray,
    ) -> _Segments:
        width = self.layout.width
        max_length = WINDOWS_PER_SEGMENT + width - 1
        text = sliding_window_view(np.pad(self.data, (0, max_length)), max_length)[
            starts
        ]
        in_segment = (
            np.arange(max_length, dtype=np.int32)
            < (window_counts + width - 1).astype(np.int32)[:, None]
        )
        encoded = to_binary_array(
            text[in_segment], lengths_to_offsets(window_counts + width - 1)
        ).dictionary_encode()
        segment_codes = encoded.indices.to_numpy()
        first_idx = np.unique(segment_codes, return_index=True)[1]

        shards = self.buckets[self.bucket_of_run[run_idx[first_idx]]] >> 32
        needs_rehash = is_skewed[first_idx]
        shards[needs_rehash] = self.layout.shard_of(
            _row_hashes(text[first_idx[needs_rehash], :width])
        )
        order = np.argsort(shards, kind="stable")
        sent_idx = first_idx[order]
        sent_text = flatten_bytes(encoded.dictionary.take(order))[0]
        return _Segments(
            starts,
            window_counts,
            self.doc_ids[run_idx],
            sent_idx,
            shards[order],
            np.argsort(order)[segment_codes],
            sent_text,
        )


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the anchor hash at each position."""
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - width + 1, WINDOWS_PER_BATCH):
        min_hashes = _min_ngram_hashes(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + width - 1], width
        )
        changes = run_starts(min_hashes)
        positions.append(batch_start + changes)
        anchors.append(min_hashes[changes])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changes = run_starts(anchors)
    return positions[changes], anchors[changes]


def _min_ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    # An n-gram of half a window is long enough to be rare and short enough to be shared by many adjacent windows.
    ngram_bytes = max(8, width // 16 * 8)
    words = byte_ngrams(data, "<u8")
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    n_covered = 1
    ngrams_per_window = width - ngram_bytes + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes ^ column) * HASH_MULTIPLIER
    return hashes


def _list_buckets(layout: _Layout, rows: pa.Table) -> pa.Table:
    block = _Block(layout, rows)
    addresses, offsets = _build_shard_addresses(
        block, BUCKET_COUNT_PART, block.buckets >> 32
    )
    tags = block.buckets.astype(np.uint32)
    sizes = np.minimum(block.sizes, 2**16 - 1).astype(np.uint16)
    return pa.table(
        addresses
        | {
            "tags": to_binary_array(tags, offsets),
            "sizes": to_binary_array(sizes, offsets),
        }
    )


def _count_buckets(layout: _Layout, requests: pa.Table) -> pa.Table:
    tags, offsets = flatten_bytes(requests["tags"])
    bucket_idx = np.unique(tags.view(np.uint32), return_inverse=True)[1]
    sizes = np.bincount(
        bucket_idx, flatten_bytes(requests["sizes"])[0].view(np.uint16)
    )[bucket_idx]
    states = np.select(
        [sizes == 1, sizes > layout.max_bucket_size], [FINISHED, CROWDED], SHARED
    )
    return _build_responses(requests, states.astype(np.uint8), offsets // 4)


def _emit_segments(layout: _Layout, rows: pa.Table, answers: pa.Table) -> pa.Table:
    block, tables = _Block(layout, rows), []
    for part, segments in enumerate(block.open_stretches(answers)):
        addresses, offsets = _build_shard_addresses(block, part, segments.shards)
        window_counts = segments.windows[segments.sent]
        payload = {
            "windows": to_binary_array(window_counts.astype(np.uint8), offsets),
            "first_ids": to_binary_array(segments.doc_ids[segments.sent], offsets),
            "text": to_binary_array(
                segments.sent_text,
                lengths_to_offsets(window_counts + layout.width - 1)[offsets],
            ),
        }
        tables.append(pa.table(addresses | payload))
    return pa.concat_tables(tables)


def _find_duplicate_windows(layout: _Layout, requests: pa.Table) -> pa.Table:
    """Return a bitmask per segment marking the windows that also occur in a document with a smaller id."""
    window_counts, offsets = flatten_bytes(requests["windows"])
    first_ids = flatten_bytes(requests["first_ids"])[0].view(np.int64)
    lengths = window_counts.astype(np.int64) + layout.width - 1
    encoded = to_binary_array(
        flatten_bytes(requests["text"])[0], lengths_to_offsets(lengths)
    ).dictionary_encode()
    segment_codes = encoded.indices.to_numpy()

    data, dict_offsets = flatten_bytes(encoded.dictionary)
    dict_window_counts = np.diff(dict_offsets) - layout.width + 1
    dict_idx = run_indices(dict_window_counts)
    window_idx = positions_in_runs(dict_window_counts)
    buckets = compute_bucket_pointers(data, layout.width)[
        dict_offsets[dict_idx] + window_idx
    ]

    min_ids = np.full((len(dict_window_counts), WINDOWS_PER_SEGMENT), MAX_DOC_ID)
    min_ids[dict_idx, window_idx] = _min_id_by_group(
        buckets, _min_id_by_group(segment_codes, first_ids)[dict_idx]
    )[buckets]
    masks = np.packbits(min_ids[segment_codes] < first_ids[:, None]).view(np.uint32)
    return _build_responses(requests, masks, offsets)


def _min_id_by_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(groups.max() + 1, MAX_DOC_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _remove_block_repeats(
    layout: _Layout, rows: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _Block(layout, rows)
    is_removed = np.zeros(len(block.data), bool)
    for part, segments in enumerate(block.open_stretches(answers)):
        is_duplicate = (
            np.unpackbits(_read_responses(answers, part))
            .view(bool)
            .reshape(-1, WINDOWS_PER_SEGMENT)[segments.stand_ins]
        )
        is_later_copy = (
            segments.doc_ids > segments.doc_ids[segments.sent][segments.stand_ins]
        )
        is_duplicate[is_later_copy] = (
            np.arange(WINDOWS_PER_SEGMENT) < segments.windows[is_later_copy, None]
        )
        segment_idx, window_idx = np.nonzero(is_duplicate)
        is_removed[segments.starts[segment_idx] + window_idx] = True

    n_covered = 1
    while n_covered < layout.width:
        step = min(n_covered, layout.width - n_covered)
        is_removed[step:] |= is_removed[:-step]
        n_covered += step

    boundaries = np.union1d(run_starts(is_removed), block.offsets)
    is_removed_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_span]
    ends = boundaries[1:][is_removed_span]
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    remaining_bytes = to_binary_array(
        block.data[~is_removed],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    columns = [
        block.given_ids,
        np.diff(block.offsets),
        to_list_array(spans, span_offsets),
        remaining_bytes,
    ]
    return pa.table(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _build_shard_addresses(
    block: _Block, part: int, shards: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the address columns and entry offsets for each shard's request. ``shards`` must be sorted."""
    starts = run_starts(shards)
    source_columns = {
        "block": np.full(len(starts), block.number),
        "part": np.full(len(starts), part),
    }
    return source_columns | {"shard": shards[starts]}, np.append(starts, len(shards))


def _build_responses(
    requests: pa.Table, answers: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["block", "part", "shard"]).append_column(
        "answers", to_binary_array(answers, offsets)
    )


def _read_responses(responses: pa.Table, part: int) -> np.ndarray:
    """Return the response bytes for ``part`` in request order."""
    return flatten_bytes(
        responses.filter(responses["part"].to_numpy() == part).sort_by("shard")[
            "answers"
        ]
    )[0]
