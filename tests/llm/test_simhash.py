import random
from itertools import combinations

import pytest
import xxhash

from quarterwatt.llm import queries, simhash
from quarterwatt.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            if groups[left] is not groups[right]:
                merged = groups[left] | groups[right]
                groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6])
@pytest.mark.parametrize("corpus_size", [10, 10**7, 10**9, 10**11])
def test_pairs_within_max_distance_share_blocking_key_and_pass_chain_filters(
    max_distance, corpus_size
):
    rng = random.Random(1)
    ring = simhash._Ring(max_distance)
    keys = ring.keys(corpus_size)
    filters = ring.chain_filters()
    for _ in range(1000):
        diff_bits = flip_random_bits(rng, 0, max_distance)
        assert any(
            not diff_bits & key_mask
            and all(
                (diff_bits & int(masks[index])).bit_count() <= max_bits
                for masks, max_bits in filters
            )
            for index, key_mask in keys
        )


@pytest.mark.parametrize("tile_size", [500, 7])
def test_chains_and_dense_groups_match_brute_force(spark, tile_size):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(100)]
    values += [flip_random_bits(rng, values[0], rng.randint(0, 6)) for _ in range(200)]
    for _ in range(200):
        values.append(flip_random_bits(rng, values[-1], rng.choice([3, 4, 4, 5])))
    fingerprints = dict(
        zip(rng.sample(range(10_000), len(values)), (value - 2**63 for value in values))
    )
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    actual = (
        group_fingerprints(fingerprints_df, tile_size=tile_size)
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == compute_reference_components(fingerprints, 4)


def test_handles_edge_case_rows(spark):
    groups = find_near_duplicate_groups(
        add_conflicting_columns(corpus(spark, make_edge_case_rows()))
    ).collect()
    components = [1, 1, 1, 2, 2, 2, 5, 6, 7, 8, 1, None, 2, -(2**63), -(2**63)]
    expected = [
        (doc_id, compute_reference_fingerprint(text), component_id)
        for (doc_id, text), component_id in zip(make_edge_case_rows(), components)
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicate = (9, generate_text(3, 30_000).upper() + " with a footer")
    docs_df = add_conflicting_columns(
        corpus(spark, [*make_edge_case_rows(), near_duplicate])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        [(1,), (2,), (5,), (6,), (7,), (8,), (None,), (-(2**63),)]
    )
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_deduplication_shuffles_text_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(
        corpus(
            spark,
            [(1, "same text"), (1, "same text"), (2, "Same text"), (None, "other")],
        )
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == [(1,), (None,)]


def test_heavily_duplicated_rows_are_partially_aggregated_before_shuffle(spark):
    rows = [
        *[(1, "same text", "en"), (1, "same text", "de")] * 500,
        (2, "Same text", "en"),
        (3, "other", "en"),
    ]
    deduplicated_df = drop_near_duplicates(corpus(spark, rows))
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan and "Window" not in plan
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (1, "same text"),
        (3, "other"),
    ]


def test_report_matches_brute_force(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    fingerprints = {row.doc_id: compute_reference_fingerprint(row.text) for row in docs}
    components = compute_reference_components(fingerprints, 4)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert to_sorted_tuples(
        queries.near_duplicates(spark, small_dir)
    ) == to_sorted_tuples(expected)
