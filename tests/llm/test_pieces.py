import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from quarterwatt.llm import queries
from quarterwatt.llm.documents import get_tokenizer_path
from quarterwatt.llm.pieces import PieceModel
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)

# Appending these protobuf bytes to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def test_token_ids_match_sentencepiece_for_edge_cases(spark, library):
    rng = random.Random(1)
    pieces = [
        library.id_to_piece(i).replace("▁", " ")
        for i in range(259, library.vocab_size())
    ]
    texts = [
        *("".join(rng.choices(pieces, k=200)) for _ in range(30)),
        "x".join(" " * length for length in range(1, 80)),
        " ".join(char * length for char in "-=.*a" for length in range(1, 70)),
        "▁ marks ▁▁ and 𝔘nknown \U0010ffff characters\r\n",
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    encoded = (
        PieceModel()
        .encode(add_conflicting_columns(corpus(spark, rows)))
        .select("doc_id", "word", "ids")
    )
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (doc_id, "extra", library.encode(text or "")) for doc_id, text in rows
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    rows = list(enumerate(generate_text(1, 300).split()))
    encoded = PieceModel(str(path)).encode(corpus(spark, rows)).select("doc_id", "ids")
    assert to_sorted_tuples(encoded) == to_sorted_tuples(
        (doc_id, reference_tokenizer.encode(text)) for doc_id, text in rows
    )


def test_decoding(spark, library):
    hello_ids = library.encode(" Hello wörld 𝔘\n")
    invalid_utf8_id = library.piece_to_id("<0xF0>")
    cases = [
        hello_ids,
        [1, *hello_ids, 2],
        [],
        [1],
        [*hello_ids, 0, invalid_utf8_id, *hello_ids],
    ]
    rows = [*enumerate(cases), (7, None), (8, [None, -1, 10**6, *hello_ids])]
    decoded = spark.createDataFrame(rows, "n int, ids array<int>").select(
        "n", PieceModel().decode("ids")
    )
    expected = [
        *enumerate(library.decode(ids) if ids else "" for ids in cases),
        (7, None),
        (8, " Hello wörld 𝔘\n"),
    ]
    assert to_sorted_tuples(decoded) == expected


def test_empty_input_returns_no_rows(spark):
    assert queries.encode_and_verify(corpus(spark, [])).collect() == []


def test_report_matches_sentencepiece_and_round_trips(spark, small_dir, library):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True)
        for doc_id, text in texts.items()
    ]
    assert to_sorted_tuples(queries.piece_ids(spark, small_dir)) == to_sorted_tuples(
        expected
    )
