import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from quarterwatt.llm import queries, token_files
from quarterwatt.llm.documents import get_tokenizer_path
from quarterwatt.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def compute_reference_token_ids(tokenizer_name, texts, end_id=1):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def test_per_word_encoding_requires_tokenizer_that_drops_whitespace():
    assert token_files._supports_per_word_encoding(
        Tokenizer.from_file(get_tokenizer_path(BY_WORD))
    )
    assert not token_files._supports_per_word_encoding(
        Tokenizer.from_file(get_tokenizer_path(BY_BYTE))
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {
            "normalizer": normalizers.Sequence(
                [normalizers.NFKD(), normalizers.StripAccents()]
            )
        },
        {"normalizer": normalizers.NFD()},
        {"pre_tokenizer": pre_tokenizers.WhitespaceSplit()},
        {"pre_tokenizer": pre_tokenizers.BertPreTokenizer()},
    ],
    ids=[
        "as-given",
        "without-accents",
        "decomposed",
        "marks-stay-in-words",
        "marks-stand-alone",
    ],
)
def test_per_word_encoding_matches_reference_tokenizer_on_letters_and_punctuation(
    changes,
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BY_WORD))
    for component, replacement in changes.items():
        setattr(tokenizer, component, replacement)
    characters = (
        token_files.LETTERS + 30 * f"{token_files.PUNCTUATION}aeistAI'1\u0301        "
    )
    texts = ["".join(rng.choices(characters, k=500)) for _ in range(200)]
    encoder = token_files._Encoder(tokenizer.to_str())
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        encoder.works_by_word
        and encoder.encode(pa.array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize(("name", "end_id"), [(BY_WORD, 1), (BY_BYTE, 70_000)])
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, end_id):
    path = f"{tmp_path}/token files"
    docs_df = add_conflicting_columns(corpus(spark, make_edge_case_rows()))
    write_token_files(docs_df, path, get_tokenizer_path(name), end_id)
    rows = read_token_files(spark, path).orderBy("start").collect()

    doc_ids, texts = zip(*make_edge_case_rows())
    expected = zip(doc_ids, compute_reference_token_ids(name, texts, end_id))
    assert to_sorted_tuples(
        (row.doc_id, row.tokens) for row in rows
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows[:-1])]
    ).tolist()


def test_shards_listed_in_manifest_can_be_memory_mapped(spark, tmp_path):
    texts = [generate_text(n, 5 * n) for n in range(40)]
    write_token_files(
        corpus(spark, list(enumerate(texts))),
        str(tmp_path),
        get_tokenizer_path(BY_WORD),
        end_id=1,
    )
    (tmp_path / "shard-000000-lost-attempt.tokens").write_bytes(b"left over")

    documents = []
    for shard in pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist():
        assert shard["base"] == sum(map(len, documents))
        tokens = np.memmap(tmp_path / f"{shard['name']}.tokens", "<u2", "r")
        offsets = np.memmap(tmp_path / f"{shard['name']}.offsets", "<u8", "r")
        documents += [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert documents == compute_reference_token_ids(BY_WORD, texts)
    assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_heavily_duplicated_rows_are_distributed_across_shards(spark, tmp_path):
    docs_df = spark.range(0, 3200, 1, 16).selectExpr(
        "if(id % 2 = 0, 1000, id) AS doc_id", "'same words' AS text"
    )
    write_token_files(
        docs_df,
        str(tmp_path),
        get_tokenizer_path(BY_WORD),
        end_id=1,
        shard_text_bytes=4000,
    )
    assert max(pq.read_table(tmp_path / "manifest")["n_documents"].to_pylist()) <= 800
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        row.doc_id for row in docs_df.collect()
    )


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        corpus(spark, []), str(tmp_path), get_tokenizer_path(BY_WORD), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            corpus(spark, []), str(tmp_path), get_tokenizer_path(BY_WORD), end_id=1
        )


def test_report_matches_reference_tokenizer(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    encoded = compute_reference_token_ids(BY_WORD, [row.text for row in docs])
    start_offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    expected = zip(
        [row.doc_id for row in docs], start_offsets, map(len, encoded), checksums
    )
    assert to_sorted_tuples(
        queries.token_file_index(spark, small_dir)
    ) == to_sorted_tuples(expected)
