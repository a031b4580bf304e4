import random
import re
from collections import Counter

import pytest

from quarterwatt.llm import queries
from quarterwatt.llm.quality_rules import QualityRules
from quarterwatt.settings import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    get_shuffled_columns,
    to_sorted_tuples,
    add_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_statistics(doc_id, text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_and_repetitive_rows_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab#|é  \n\r", k=length)) for length in range(0, 600, 7)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 100),
        (9, "x y " * 50_000),
        (10, "a a a"),
        (11, "a a a a"),
    ]
    result = QualityRules().judge(add_conflicting_columns(corpus(spark, rows)))
    assert to_sorted_tuples(result.select(BASE_COLUMNS)) == to_sorted_tuples(
        compute_reference_statistics(*row) for row in rows
    )
    assert {"_words", "_result", "odd. name"} <= set(result.columns)
    assert QualityRules().judge(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_removes_boilerplate_lines_repeated_within_a_host(
    spark, setting, broadcast_limit
):
    setting(MAX_BROADCAST_BYTES.name, broadcast_limit)
    footer = generate_text(99, 58)
    rows = [
        *(
            (n, f"{generate_text(n, 100)}\n\nPage {n}  {footer}", None, "shop")
            for n in (1, 2)
        ),
        (3, f" PAGE 77\t{footer.upper()}\r\n{generate_text(3, 60)}", None, "shop"),
        (4, f"{generate_text(4, 59)}\npage 4 {footer}", None, "shop"),
        *(
            (n, f"{generate_text(n, 10)}\npage 1 {footer}", None, "blog")
            for n in (5, 6, 7)
        ),
        *((n, generate_text(8, 60), None, "mirror") for n in range(8, 14)),
        *((None, f"{generate_text(n, 60)}\nHome", None, None) for n in range(20, 24)),
    ]
    result = (
        QualityRules()
        .judge(corpus(spark, rows))
        .select("doc_id", "clean_text", "n_removed_words", "kept")
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [
            *((n, f"{generate_text(n, 100)}\n", 60, True) for n in (1, 2)),
            (3, generate_text(3, 60), 60, True),
            (4, generate_text(4, 59), 60, False),
            *(
                (doc_id, text, 0, True)
                for doc_id, text, _, host in rows
                if host in ("blog", "mirror")
            ),
            *((None, generate_text(n, 60), 1, True) for n in range(20, 24)),
        ]
    )


def test_boilerplate_must_exceed_document_frequency_threshold_on_large_host(spark):
    rows = [
        (
            n,
            generate_text(n, 9) + "\nrare" * (n < 5) + "\ncommon" * (n < 6),
            None,
            "large",
        )
        for n in range(500)
    ]
    cleaned = QualityRules().remove_boilerplate(corpus(spark, rows))
    assert (
        cleaned.where("doc_id = 0").first().clean_text == generate_text(0, 9) + "\nrare"
    )


def test_report_matches_brute_force_without_python_udfs(spark, small_dir):
    report = queries.quality_verdicts(spark, small_dir)
    docs = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(report.select(BASE_COLUMNS)) == to_sorted_tuples(
        compute_reference_statistics(*row) for row in docs
    )
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )


def test_report_does_not_shuffle_text_when_results_exceed_broadcast_limit(
    spark, setting, medium_dir
):
    setting(MAX_BROADCAST_BYTES.name, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_columns = get_shuffled_columns(queries.quality_verdicts(spark, medium_dir))
    assert "doc_id" in shuffled_columns and "text" not in shuffled_columns
