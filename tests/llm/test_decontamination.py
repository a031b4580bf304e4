import random
import re

import pytest

from quarterwatt.llm import queries
from quarterwatt.llm.decontamination import SpacedSeeds
from quarterwatt.settings import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    get_shuffled_columns,
    to_sorted_tuples,
    add_conflicting_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def has_overlap_brute_force(text, item):
    """Check whether ``text`` overlaps a benchmark item by testing every alignment and window."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    matches_by_offset = {}
    for item_pos, item_word in enumerate(item_words):
        for doc_pos in (
            doc_pos
            for doc_pos, doc_word in enumerate(doc_words)
            if doc_word == item_word
        ):
            matches_by_offset.setdefault(doc_pos - item_pos, []).append(item_pos)
    min_matches = min(11, len(item_words))
    spans = (
        last - first
        for positions in matches_by_offset.values()
        for first, last in zip(positions, positions[min_matches - 1 :])
    )
    return len(item_words) >= 7 and any(span < 13 for span in spans)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_edited_passages_match_brute_force(spark, setting, broadcast_limit):
    setting(MAX_BROADCAST_BYTES.name, broadcast_limit)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    items = [
        (n, generate_text(1000 + n, length))
        for n, length in enumerate([5, 7, 9, 11, 12, 13, 14, 20, 40])
    ]
    rows = []
    for doc_id in range(400):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 5]) :][
            : rng.randint(10, 16)
        ]
        for position in rng.sample(
            range(len(passage)), min(len(passage), rng.randint(0, 3))
        ):
            passage[position] = "replaced"
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 1, 20])) for _ in range(2)
        )
        rows.append((doc_id, f"{prefix} {', '.join(passage).upper()}\n{suffix}"))

    expected = [
        (doc_id, [n for n, item in items if has_overlap_brute_force(text, item)])
        for doc_id, text in rows
    ]
    flagged = SpacedSeeds().flag(corpus(spark, rows), benchmark(spark, items))
    assert to_sorted_tuples(flagged.select("doc_id", "item_ids")) == to_sorted_tuples(
        expected
    )
    assert 50 < sum(bool(item_ids) for _, item_ids in expected) < 350


def test_returns_overlap_positions(spark):
    item = generate_text(1, 30)
    edited = " ".join(
        "other" if position in (8, 20) else word
        for position, word in enumerate(item.split())
    )
    docs = corpus(
        spark, [(1, f"{generate_text(2, 10)} {edited} {generate_text(3, 10)} {item}")]
    )
    overlaps = SpacedSeeds().overlaps(
        docs, benchmark(spark, [(8, item.upper()), (7, item)])
    )
    assert to_sorted_tuples(overlaps) == [(1, 7, 10, 39), (1, 7, 50, 79)]


def test_handles_edge_case_rows(spark):
    leaked = [
        generate_text(2, 20),
        generate_text(4, 20),
        generate_text(3, 30_000)[-200:],
    ]
    items = benchmark(
        spark,
        [
            (1, leaked[0]),
            (1, leaked[0]),
            (None, leaked[1]),
            (2, leaked[2]),
            (3, None),
            (4, ""),
        ],
    )
    flagged = SpacedSeeds().flag(
        add_conflicting_columns(corpus(spark, make_edge_case_rows())), items
    )
    expected = [
        (doc_id, text, any(item in (text or "") for item in leaked), "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        flagged.select("doc_id", "text", "contaminated", "seed")
    ) == to_sorted_tuples(expected)
    assert SpacedSeeds().flag(corpus(spark, []), items).collect() == []
    assert (
        SpacedSeeds()
        .flag(corpus(spark, make_edge_case_rows()), benchmark(spark, []))
        .where("contaminated")
        .isEmpty()
    )


def test_report_matches_brute_force_without_python_udfs(spark, small_dir):
    docs, items = (
        queries.read_table(spark, small_dir, name)
        for name in ("documents", "benchmark")
    )
    item_rows = items.orderBy("item_id").collect()
    item_ids_by_doc = {
        row.doc_id: [
            n for n, item in item_rows if has_overlap_brute_force(row.text, item)
        ]
        for row in docs.collect()
    }
    expected = [
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in item_ids_by_doc.items()
    ]
    assert any(item_ids_by_doc.values()) and to_sorted_tuples(
        queries.benchmark_leaks(spark, small_dir)
    ) == to_sorted_tuples(expected)
    plan = (
        SpacedSeeds()
        .overlaps(docs, items)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_report_does_not_shuffle_text_when_results_exceed_broadcast_limit(
    spark, setting, small_dir
):
    setting(MAX_BROADCAST_BYTES.name, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_columns = get_shuffled_columns(queries.benchmark_leaks(spark, small_dir))
    assert "doc_id" in shuffled_columns and "text" not in shuffled_columns
