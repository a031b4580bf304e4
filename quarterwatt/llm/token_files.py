"""Read and write token ids as flat binary files that a trainer can memory-map.

A folder holds the corpus, sorted by ascending ``doc_id`` and sharded. Each shard has three little-endian files:

- ``<name>.tokens``: the concatenated token ids of its documents, as unsigned integers of ``token_bytes`` bytes.
- ``<name>.offsets``: each document's start offset, then the shard's end offset, as unsigned 64-bit token counts.
- ``<name>.ids``: the document ids as signed 64-bit integers. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards in order, each with its global token offset, ``base``. Only files
listed in the manifest belong to the corpus. Every task attempt uses unique file names, so a failed or retried task
may leave orphaned files but cannot corrupt another attempt's output.
"""

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from quarterwatt.files import Folder
from quarterwatt.llm import documents
from quarterwatt.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    chunk_by_size,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    chunk_texts,
)
from quarterwatt.settings import get_shuffle_partitions

SHARD_SCHEMA = (
    "shard long, name string, token_bytes long, n_documents long, n_tokens long"
)

TEXT_BYTES_PER_BATCH = 4 * 2**20
WORDS_PER_BATCH = 4096
# A task clears its cache of encoded words once the cache exceeds this size.
MAX_CACHE_BYTES = 16 * 2**20

# Normalisers that never act across whitespace and leave lowercase ASCII letters unchanged.
LOCAL_NORMALIZERS = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Samples of each kind of word, combined pairwise to test where a pre-tokenizer splits.
PROBE_WORDS = ["abcdefghijklmnopqrstuvwxyz", "Élan", "42", "'s", "?!", "漢字"]
# Latin, Greek and Cyrillic letters, which no normaliser combines with each other, and common trailing punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
PUNCTUATION = ".,;:!?"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 80 * 2**20,
) -> None:
    """Encode each text using a ``tokenizers`` definition file, append ``end_id``, and write shards to a new folder.

    Executors write directly to the folder, so it must be mounted on all of them or be on a filesystem that PyArrow can
    access. A null text is treated as empty and yields only ``end_id``. Duplicate rows are preserved. Rows with the same
    id are ordered by text hash, and null ids sort last. Other columns are ignored, and empty input produces an empty
    manifest. Truncation is disabled regardless of the tokenizer's configuration.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2^31 - 1")
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()

    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    write_partition = partial(
        _write_shard, folder.uri, definition, end_id, 2 if max_token_id < 2**16 else 4
    )
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        -(-documents.count_text_bytes(docs) // shard_text_bytes),
    )
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    # Use the source partition as a tiebreaker so rows with the same id and text can be split across shards.
    shards = (
        docs.select(
            documents.doc_id(),
            documents.text().alias("text"),
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(n_shards, *sort_keys, "origin")
        .drop("origin")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, SHARD_SCHEMA)
    )
    # The unpartitioned window is safe because the prefix sum runs over only one row per shard.
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("base", base_offset).write.parquet(f"{folder.path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``tokens``.

    Tokens are returned as an array or, with ``as_bytes``, as little-endian unsigned 32-bit integers packed into one
    binary value. Locally mounted files are memory-mapped; other filesystems use range reads.
    """
    folder = Folder(spark, path)
    shards = spark.read.schema(f"{SHARD_SCHEMA}, base long").parquet(
        f"{folder.path}/manifest"
    )
    schema = f"doc_id long, start long, n_tokens long, tokens {'binary' if as_bytes else 'array<int>'}"
    n_partitions = max(1, min(shards.count(), 4 * get_shuffle_partitions(spark)))
    return shards.repartition(n_partitions).mapInArrow(
        partial(_read_shards, folder.uri, as_bytes), schema
    )


class _Encoder:
    """Text encoder that caches token ids per distinct word when the tokenizer splits on and discards whitespace."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.works_by_word = _supports_per_word_encoding(self.tokenizer)
        self.plain_words = (
            _FastPathEncoder(self.tokenizer) if self.works_by_word else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.works_by_word:
            return pa.concat_arrays(
                [
                    self._encode_each(texts[chunk].to_pylist())
                    for chunk in chunk_texts(texts)
                ]
            )
        words = pc.ascii_split_whitespace(texts)
        if self.known_words.nbytes + self.known_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Put the cached words first so their dictionary indices stay stable.
        n_cached = len(self.known_words)
        dict_encoded = pa.concat_arrays(
            [self.known_words, words.flatten().cast(pa.string())]
        ).dictionary_encode()
        self.known_words = dict_encoded.dictionary
        starts = range(n_cached, len(self.known_words), WORDS_PER_BATCH)
        new_ids = [
            self._encode_words(self.known_words[start : start + WORDS_PER_BATCH])
            for start in starts
        ]
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        return concat_lists(
            self.known_ids.take(dict_encoded.indices[n_cached:]),
            words.offsets.to_numpy(),
        )

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.string()), _id_lists([])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        use_fast_path = pc.match_substring_regex(words, self.plain_words.pattern)
        fast_path_ids = _id_lists(
            list(map(self.plain_words.encode, words.filter(use_fast_path).to_pylist()))
        )
        fallback_ids = self._encode_each(
            words.filter(pc.invert(use_fast_path)).to_pylist()
        )
        return pa.concat_arrays([fallback_ids, fast_path_ids]).take(
            pc.sort_indices(pc.sort_indices(use_fast_path))
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return _id_lists(
            [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )


class _FastPathEncoder:
    """Fast path for the common case: a word made of letters and at most one trailing punctuation mark.

    Normalisation and pre-tokenization dominate the library's runtime, so their output is precomputed per character and
    the tokenizer's model is called directly. Words with characters that either step handles unexpectedly are excluded.
    """

    def __init__(self, tokenizer: Tokenizer):
        def preprocess(text: str) -> list[str]:
            return _pre_tokenize(
                tokenizer,
                (
                    tokenizer.normalizer.normalize_str(text)
                    if tokenizer.normalizer
                    else text
                ),
            )

        self.tokenize = tokenizer.model.tokenize
        normalized = {letter: "".join(preprocess(letter)) for letter in LETTERS}
        letter_map = {
            c: norm
            for c, norm in normalized.items()
            if norm and preprocess(f"a{c}{c}a") == [f"a{norm}{norm}a"]
        }
        punctuation = "".join(
            m
            for m in PUNCTUATION
            if all(
                preprocess(c + m) == [norm, *preprocess(m)]
                for c, norm in letter_map.items()
            )
        )
        self.pattern = (
            rf"\A[{''.join(letter_map)}]+({'|'.join(map(re.escape, punctuation))})?\z"
        )
        self.spellings = str.maketrans(letter_map | dict.fromkeys(punctuation))
        self.endings = {
            mark: tokenizer.encode(mark, add_special_tokens=False).ids
            for mark in punctuation
        }

    def encode(self, word: str) -> list[int]:
        return [
            token.id for token in self.tokenize(word.translate(self.spellings))
        ] + self.endings.get(word[-1], [])


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _id_lists(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that per-word encoding matches whole-text encoding and that pre-tokenization keeps letter runs intact."""
    normalizer = (
        json.loads(tokenizer.normalizer.__getstate__())
        if tokenizer.normalizer
        else {"normalizers": []}
    )
    steps = normalizer.get("normalizers", [normalizer])
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        not all(
            step["type"] in LOCAL_NORMALIZERS or step == COLLAPSE_WHITESPACE
            for step in steps
        )
        or any(re.search(rf"\s|^[\w{PUNCTUATION}]+$", token) for token in added_tokens)
        or getattr(tokenizer.model, "dropout", None)
        or tokenizer.pre_tokenizer is None
    ):
        return False
    pre_tokenize = partial(_pre_tokenize, tokenizer)
    return pre_tokenize(PROBE_WORDS[0]) == PROBE_WORDS[:1] and all(
        pre_tokenize(f"{space}{first}{space}{second}{space}")
        == pre_tokenize(first) + pre_tokenize(second)
        for first in PROBE_WORDS
        for second in PROBE_WORDS
        for space in " \t\n\v\f\r"
    )


def _write_shard(
    uri: str,
    definition: str,
    end_id: int,
    token_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    # Disable tokenizer parallelism by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = _Encoder(definition)
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06}-{uuid.uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    fs, folder = FileSystem.from_uri(uri)
    with (
        fs.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        fs.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        fs.open_output_stream(f"{folder}/{name}.ids") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
            for chunk in chunk_texts(batch["text"], TEXT_BYTES_PER_BATCH):
                token_ids = encoder.encode(batch["text"][chunk])
                ends = lengths_to_offsets(token_ids.value_lengths().to_numpy())[1:]
                tokens_file.write(
                    np.insert(
                        token_ids.flatten().to_numpy().astype(f"<u{token_bytes}"),
                        ends,
                        end_id,
                    )
                )
                offsets_file.write(
                    (n_tokens + ends + np.arange(1, len(ends) + 1)).astype("<u8")
                )
                n_tokens += int(ends[-1]) + len(ends)
                release_memory()
    entry = {
        "shard": shard,
        "name": name,
        "token_bytes": token_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _read_shards(
    uri: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    if isinstance(fs, LocalFileSystem):
        fs = LocalFileSystem(use_mmap=True)

    def read_array(
        name: str, dtype: str, start: int = 0, count: int | None = None
    ) -> np.ndarray:
        with fs.open_input_file(f"{folder}/{name}") as file:
            item_size = np.dtype(dtype).itemsize
            file.seek(start * item_size)
            return np.frombuffer(
                file.read_buffer(None if count is None else count * item_size), dtype
            )

    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        name = shard["name"]
        offsets = read_array(f"{name}.offsets", "<u8").astype(np.int64)
        non_null_ids = pa.array(read_array(f"{name}.ids", "<i8"))
        doc_ids = pa.concat_arrays(
            [
                non_null_ids,
                pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64()),
            ]
        )
        for chunk in chunk_by_size(np.diff(offsets), CHUNK_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            token_ids = read_array(
                f"{name}.tokens",
                f"<u{shard['token_bytes']}",
                int(bounds[0]),
                int(bounds[-1] - bounds[0]),
            )
            local_offsets = bounds - bounds[0]
            tokens = (
                to_binary_array(token_ids.astype("<u4"), local_offsets)
                if as_bytes
                else to_list_array(token_ids.astype(np.int32), local_offsets)
            )
            columns = [
                doc_ids[chunk],
                shard["base"] + bounds[:-1],
                np.diff(bounds),
                tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "tokens"])
