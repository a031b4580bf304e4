"""All credentials in this file are fake test data."""

import hashlib
import random
import string

from quarterwatt.llm import queries
from quarterwatt.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)

HEX_TOKEN = "0123456789abcdef0123"
HIGH_ENTROPY_TOKEN = "q7Zx2LmV9pTkR4wYb8NcJ1sHf6Gd"


def collect_findings(spark, texts):
    rows = (
        find_secrets(corpus(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    return [
        [(span.kind, row.text[span.value_start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_detects_secret_patterns(spark):
    cases = {
        f'😀é token = "{HEX_TOKEN}"': [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
        "API_Key':  'twelve.chars'": [("assign", "twelve.chars")],
        "password=eleven.char": [],
        "password\t= not.after.a.tab": [],
        "paſſword=only.ascii.letters": [],
        "token=secret: the.short.match.hides.this": [],
        "AKIAABCDEFGHIJ1234 AKIAABCDEFGHIJ123": [("access", "AKIAABCDEFGHIJ1234")],
        f"x{HEX_TOKEN[:16]}x {HEX_TOKEN[:15]}": [("hex", HEX_TOKEN[:16])],
        f"secret={HIGH_ENTROPY_TOKEN} and {HIGH_ENTROPY_TOKEN}": [
            ("assign", HIGH_ENTROPY_TOKEN),
            ("random", HIGH_ENTROPY_TOKEN),
        ],
    }
    assert collect_findings(spark, cases) == list(cases.values())


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    row = redact_secrets(corpus(spark, [(1, "my Password: 'correct.horse'")])).first()
    assert list(map(tuple, row.secrets)) == [("assign", 3, 27, 14)]
    assert row.text == "my Password: '[REDACTED]'"


def test_detects_high_entropy_strings_without_pattern_match(spark):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 64)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    findings = collect_findings(spark, [f"send {key} along" for key in keys])
    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, findings)
    ) >= 0.95 * len(keys)


def test_ignores_digests_and_identifiers(spark):
    non_secrets = [
        hashlib.sha256(b"made up").hexdigest().upper(),
        "3f2b8c1e-9a4d-4e7b-b6c5-0d1e2f3a4b5c",
        "orders/3f2b8c1e-9a4d-4e7b-b6c5-0d1e2f3a4b5c/items",
        f"sha384-{HIGH_ENTROPY_TOKEN}+{HIGH_ENTROPY_TOKEN}==",
        "AbstractHTTPProxyFactoryBean2 x86_64-pc-linux-gnu-gcc-12 MAX_XFER_RQ_SZ_KB_V2_CFG",
        "usr/lib/x86_64-linux-gnu/qt5 Donaudampfschifffahrtsgesellschaft " + "-" * 40,
    ]
    assert collect_findings(spark, non_secrets) == [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_scans_full_text(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, f'é token="{HEX_TOKEN}" {HIGH_ENTROPY_TOKEN}'),
        (2, HEX_TOKEN),
        (3, f"{long_text} {HEX_TOKEN}."),
    ]
    expected = [
        (1, 'é token="[REDACTED]" [REDACTED]'),
        (2, "[REDACTED]"),
        (3, f"{long_text} [REDACTED]."),
    ]
    assert (
        to_sorted_tuples(redact_secrets(corpus(spark, rows)).select("doc_id", "text"))
        == expected
    )


def test_detection_and_redaction_share_one_arrow_eval_node(spark):
    plan = (
        redact_secrets(corpus(spark, [(1, HEX_TOKEN)]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows(spark):
    redacted_df = redact_secrets(
        add_conflicting_columns(corpus(spark, make_edge_case_rows()))
    )
    expected = [
        (doc_id, "[REDACTED]" if doc_id == 6 else text, "extra")
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        redacted_df.select("doc_id", "text", "key")
    ) == to_sorted_tuples(expected)
    assert redact_secrets(corpus(spark, [])).collect() == []


def test_report_hashes_only_pattern_findings(spark, tmp_path):
    corpus(
        spark, [(1, f"é token={HEX_TOKEN} {HIGH_ENTROPY_TOKEN}"), (2, None)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pattern_findings = "assign:2:28,hex:8:28"
    assert to_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_findings.encode()).hexdigest(),
            f"{pattern_findings},random:29:57",
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]
