import hashlib
import math
import random
import re

import numpy as np
import pytest

from quarterwatt.llm import queries, repeats
from quarterwatt.llm.bucket_pointers import compute_bucket_pointers
from quarterwatt.llm.repeats import remove_repeats
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)


def remove_repeats_brute_force(rows, min_bytes=50):
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(encoded_docs, key=lambda row: row[1]):
        for start in range(len(data) - min_bytes + 1):
            min_rank_by_window.setdefault(data[start : start + min_bytes], rank)
    for doc_id, rank, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if min_rank_by_window[data[start : start + min_bytes]] < rank:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_cleaned_rows(docs, **options):
    rows = remove_repeats(docs, **options).collect()
    return to_sorted_tuples(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("depth", [8, 9, 16, 33, 50])
def test_pointers_order_suffixes_to_the_given_depth(depth):
    rng = random.Random(depth)
    data = b"".join(
        rng.choices([b"\0" * 9, b"abab" * 5, b"\xffcdefghijklmnopqrs", b"a"], k=300)
    )
    pointers = compute_bucket_pointers(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    assert np.unique(pointers[: len(prefixes)], return_inverse=True)[1].tolist() == [
        ranks[p] for p in prefixes
    ]


def test_removes_repeats_of_at_least_min_bytes_from_later_documents_only(spark):
    passage = generate_text(1, 20)[:50]
    rows = [
        (2, f"<{passage}>"),
        (1, f"{passage}|{passage}"),
        (3, passage[:49]),
        (4, passage[49:] + passage[:25]),
    ]
    assert [row[2] for row in collect_cleaned_rows(corpus(spark, rows))] == [
        [],
        [(1, 51)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 4000, "max_bucket_size": 3},
        {"min_bytes": 8},
        {"min_bytes": 100},
    ],
    ids=str,
)
def test_spliced_texts_match_brute_force(spark, options):
    rng = random.Random(7)
    source = generate_text(7, 400) + "é" * 200 + "ab" * 200
    rows = [
        (
            doc_id,
            "".join(
                source[start : start + rng.randint(1, 160)]
                for start in rng.sample(range(len(source)), 5)
            ),
        )
        for doc_id in rng.sample(range(1000), 120)
    ]
    assert collect_cleaned_rows(corpus(spark, rows), **options) == to_sorted_tuples(
        remove_repeats_brute_force(rows, options.get("min_bytes", 50))
    )


def test_long_text_with_oversized_buckets_is_split_into_chunks(spark):
    rows = [
        (1, generate_text(1, 40_000)),
        (2, generate_text(1, 40_000)[77:] + " and more"),
    ]
    assert collect_cleaned_rows(
        corpus(spark, rows), max_bucket_size=1
    ) == to_sorted_tuples(remove_repeats_brute_force(rows))


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_blocks(spark, hot_id):
    rows = [(n, generate_text(n, 20)) for n in range(400)] + [
        (hot_id, f"{generate_text(3, 20)} {generate_text(9, 20)}")
    ] * 200
    docs = corpus(spark, rows).select("doc_id", "text")
    block_sizes = [
        size
        for _, size in repeats._assign_blocks(docs, 20)
        .groupBy("block")
        .count()
        .collect()
    ]
    assert max(block_sizes) <= 2 * len(rows) / 20
    assert collect_cleaned_rows(docs, block_bytes=10_000) == to_sorted_tuples(
        remove_repeats_brute_force(rows)
    )


def test_handles_edge_case_rows(spark):
    assert collect_cleaned_rows(
        add_conflicting_columns(corpus(spark, make_edge_case_rows()))
    ) == to_sorted_tuples(remove_repeats_brute_force(make_edge_case_rows()))
    assert collect_cleaned_rows(corpus(spark, [(1, None)])) == [(1, 0, [], b"")]
    assert collect_cleaned_rows(corpus(spark, [])) == []


def test_report_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in remove_repeats_brute_force(rows)
    ]
    assert to_sorted_tuples(
        queries.repeated_passages(spark, small_dir)
    ) == to_sorted_tuples(expected)
