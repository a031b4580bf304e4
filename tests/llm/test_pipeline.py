import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quarterwatt.llm.documents import get_tokenizer_path
from tests.llm.corpora import (
    SCHEMA,
    corpus,
    make_edge_case_rows,
    generate_text,
    table,
    to_sorted_tuples,
    add_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(77, 20)

# Number of edge-case rows that each stage retains.
EXPECTED_RETAINED_BY_STAGE = dict(
    zip((name for name, _ in corpus_pipeline.STAGES), [8, 8, 15, 15, 15], strict=True)
)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder):
    rows = [
        *((n, f"{generate_text(n, 80)}\nAccept all cookies") for n in range(1, 5)),
        (5, "Too short."),
        (6, generate_text(6, 2000)),
        (7, generate_text(6, 2000) + " Mirrored."),
        (8, f"{generate_text(8, 80)} {BENCHMARK_ITEM}"),
        # Dummy password, not a real credential.
        (9, f"{generate_text(9, 80)} password: correct.horse.battery"),
    ]
    pq.write_table(table(rows), f"{folder}/documents.parquet")
    expected_texts = {n: generate_text(n, 80) for n in range(1, 5)} | {
        6: generate_text(6, 2000),
        9: f"{generate_text(9, 80)} password: [REDACTED]",
    }
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    result = corpus_pipeline.run(spark, folder).select("doc_id", "ids", "round_trip")
    assert to_sorted_tuples(result) == [
        (doc_id, reference_tokenizer.encode(text), True)
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=list(EXPECTED_RETAINED_BY_STAGE)
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    result = stage(
        spark, add_conflicting_columns(corpus(spark, make_edge_case_rows())), folder
    )
    rows = result.collect()
    assert len(rows) == EXPECTED_RETAINED_BY_STAGE[name]
    if name != "sentencepiece":
        assert (
            result.columns == SCHEMA.names and result.dtypes == corpus(spark, []).dtypes
        )
        assert all(row.n_chars == len(row.text or "") for row in rows)
    assert stage(spark, corpus(spark, []), folder).collect() == []
