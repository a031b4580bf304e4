"""SentencePiece encoding and decoding.

Texts are split into *words* at positions that no vocabulary piece can span. Each distinct word is segmented once,
using the lattice in ``piece_lattice``. To do this, documents are stored in dictionary-encoded blocks: a list of
distinct words plus indices into that list. Each dictionary is hash-partitioned into *parcels*, and only these are
shuffled, never the full text.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor

from quarterwatt.llm import documents
from quarterwatt.llm.arrays import (
    to_binary_array,
    chunk_by_size,
    flatten_bytes,
    concat_lists,
    to_list_array,
    lengths_to_offsets,
    positions_in_runs,
    release_memory,
    chunk_texts,
)
from quarterwatt.llm.piece_lattice import MAX_PIECES, MAX_WORD_LENGTH, Lattice
from quarterwatt.session import new_work_dir
from quarterwatt.settings import compute_task_count

SPACE_MARK = "▁"
BLOCK_BYTES = 16 * 2**20
# Sized so that each task can sort its lattice in memory. Multiple shards per task balance the load.
TEXT_BYTES_PER_TASK = 6 * 2**20
SHARDS_PER_TASK = 3
# Spark's default limit on the number of buckets in a table.
MAX_BUCKETS = 100_000
# Frequent words occur in every block. To limit skew, add one salt value per this many blocks.
BLOCKS_PER_WORD = 4096
BYTES_AT_ONCE, IDS_AT_ONCE = 2**18, 2**15
PAIR_SLOT_BITS = 22

BLOCK_SCHEMA = "parcels array<struct<parcel: int, words: string>>, positions binary, word_counts array<long>"

# Penalty for an unknown character, relative to the worst-scoring piece.
UNKNOWN_PENALTY = 10
# Concatenated protobuf messages are merged. Appending this one disables the dummy prefix and whitespace trimming.
IDENTITY_NORMALIZER = b"\x1a\x04\x18\x00\x20\x00"


class PieceModel:
    """A BPE or unigram SentencePiece model, loaded from a file on the submitting machine."""

    def __init__(self, path: str | None = None):
        self._proto = Path(
            path or documents.get_tokenizer_path("piece_bpe_32k.model")
        ).read_bytes()
        model = SentencePieceProcessor(model_proto=self._proto)
        if model.vocab_size() > MAX_PIECES:
            raise ValueError(f"A model may have at most {MAX_PIECES} pieces")
        self._model = model
        self._pieces = model.id_to_piece(list(range(model.vocab_size())))
        predicates = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._plain_ids = [
            i
            for i in range(model.vocab_size())
            if not any(is_special(i) for is_special in predicates)
        ]

    def encode(self, docs: DataFrame, decode_again: bool = False) -> DataFrame:
        """Replace ``text`` with ``ids``, the same piece ids that the SentencePiece library produces.

        With ``decode_again``, also return ``text`` decoded from the ids. This is cheaper than a separate ``decode``.

        Null or empty text produces no ids. All rows are preserved regardless of id, including duplicates, and empty
        input produces empty output. Texts and words may be of any length. Without byte fallback, one unknown id is
        emitted per unknown character.
        """
        spark = docs.sparkSession
        passthrough_schema = docs.drop("text", "ids").schema.toNullable()
        rows = docs.select(
            struct("*").dropFields("text", "ids").alias("row"),
            documents.text().alias("text"),
        )
        pair_slots = _find_piece_pair_slots([self._pieces[i] for i in self._plain_ids])
        n_bytes = documents.count_text_bytes(docs)
        n_tasks = compute_task_count(spark, n_bytes, TEXT_BYTES_PER_TASK)
        n_shards = SHARDS_PER_TASK * n_tasks
        schema = StructType.fromDDL(BLOCK_SCHEMA)
        make_blocks = partial(_make_blocks, self._proto, pair_slots, n_shards)
        blocks = rows.mapInArrow(
            make_blocks, schema.add("rows", ArrayType(passthrough_schema))
        )
        blocks = _write_bucketed_blocks(
            blocks.withColumn("block", monotonically_increasing_id()), n_tasks
        )

        salt = pmod(F.hash("block"), lit(n_bytes // BLOCK_BYTES // BLOCKS_PER_WORD + 1))
        parcels = (
            blocks.select("block", inline("parcels"))
            .withColumn("shard", (col("parcel") + salt) % n_shards)
            .repartition(n_tasks, "shard")
        )
        words = parcels.select(
            explode(F.split("words", " ")).alias("word"), "shard"
        ).distinct()
        id_type = "<u2" if len(self._pieces) <= 2**16 else "<u4"
        encoded_parcels = (
            parcels.groupBy("shard")
            .cogroup(
                self._lattice(spark)
                .segment(words)
                .toDF("word", "own_shard", "ids")
                .groupBy("own_shard")
            )
            .applyInArrow(
                partial(_collect_shard_ids, id_type),
                "block long, parcel int, counts binary, ids binary",
            )
        )

        result_schema = StructType.fromDDL(
            "ids array<int>, text string" if decode_again else "ids array<int>"
        )
        assemble = partial(
            _assemble_documents,
            id_type,
            self._decoding_table() if decode_again else None,
        )
        cogrouped = (
            blocks.drop("parcels")
            .groupBy("block")
            .cogroup(encoded_parcels.groupBy("block"))
        )
        schema = StructType([*result_schema]).add("row", passthrough_schema)
        return cogrouped.applyInArrow(assemble, schema).select(
            "row.*", *result_schema.names
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids to text. A null array returns null; null and out-of-range ids are skipped.

        Control pieces are dropped, and invalid UTF-8 bytes become U+FFFD. Text round-trips up to the model's
        normalisation, which always treats U+2581 as a space.
        """
        table = self._decoding_table()

        @arrow_udf("string")
        def decode_batch(batch: pa.Array) -> pa.Array:
            texts = [
                _decode(table, batch[chunk])
                for chunk in chunk_by_size(_lengths(batch), IDS_AT_ONCE)
            ]
            return pc.if_else(batch.is_valid(), pa.concat_arrays(texts), None)

        return decode_batch(ids)

    def _decoding_table(self) -> pa.Array:
        """Build the id-to-bytes lookup: regular forms, then start-of-text forms, each followed by an empty entry."""
        surfaces = [self._surface(i) for i in range(len(self._pieces))]
        has_dummy_prefix = self._model.normalize("a").startswith(SPACE_MARK)
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if has_dummy_prefix and piece.startswith(SPACE_MARK)
                else surface
            )
            for piece, surface in zip(self._pieces, surfaces)
        ]
        return pa.array([*surfaces, b"", *leading_surfaces, b""], pa.large_binary())

    def _surface(self, piece_id: int) -> bytes:
        piece = self._pieces[piece_id]
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    def _lattice(self, spark: SparkSession) -> Lattice:
        model, is_bpe = self._model, _is_bpe(self._model)
        pieces = [self._pieces[i] for i in self._plain_ids]
        losses = -np.array(model.get_score(self._plain_ids))
        losses = np.append(losses, losses.max() + UNKNOWN_PENALTY)
        # BPE ranks only need their order preserved. Log-probabilities use the highest fixed-point precision that fits.
        precision = 30 - np.frexp(losses.max())[1]
        costs = (
            np.unique(losses, return_inverse=True)[1]
            if is_bpe
            else np.rint(np.ldexp(losses, precision)).clip(0)
        )
        costs = costs.astype(np.int32)
        table = pa.table(
            {
                "piece": pieces,
                "id": pa.array(self._plain_ids, pa.int32()),
                "cost": costs[:-1],
            }
        )
        first_byte_id = model.piece_to_id("<0x00>")
        return Lattice(
            pieces=spark.createDataFrame(table),
            longest_piece=max(map(len, pieces)),
            follows_merges=is_bpe,
            unknown_id=model.unk_id(),
            unknown_cost=int(costs[-1]),
            first_byte_id=first_byte_id if model.is_byte(first_byte_id) else None,
        )


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        model.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return True
    return False


def _write_bucketed_blocks(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Write blocks to shared storage as a bucketed table, so they can be joined on ``block`` without a shuffle."""
    spark = blocks.sparkSession
    table_name = f"word_blocks_{uuid.uuid4().hex}"
    path = new_work_dir(spark, "word-blocks")
    writer = blocks.write.bucketBy(min(n_buckets, MAX_BUCKETS), "block")
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    bucketed_blocks = spark.table(table_name)
    # The table is external, so dropping it removes only the catalog entry and keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_blocks


def _hash_char_pairs(text: str) -> np.ndarray:
    """Hash each pair of adjacent characters. The multipliers are arbitrary odd numbers."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points[:-1] * np.uint32(0x110001) + code_points[1:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - PAIR_SLOT_BITS


def _find_piece_pair_slots(pieces: list[str]) -> np.ndarray:
    """Return the hash slots of character pairs that occur within a piece. Collisions only result in longer words."""
    cross_piece_indices = (
        np.cumsum([len(piece) for piece in pieces[:-1]], dtype=int) - 1
    )
    return np.unique(np.delete(_hash_char_pairs("".join(pieces)), cross_piece_indices))


def _make_blocks(
    proto: bytes, pairs: np.ndarray, n_parcels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    splitter = _WordSplitter(proto, pairs)
    for batch in batches:
        for chunk in chunk_texts(batch["text"], BLOCK_BYTES):
            yield _block(splitter, batch[chunk], n_parcels)
    release_memory()


def _block(
    splitter: "_WordSplitter", batch: pa.RecordBatch, n_parcels: int
) -> pa.RecordBatch:
    release_memory()
    words, counts = zip(
        *(
            splitter.split(batch["text"][chunk])
            for chunk in chunk_texts(batch["text"], BYTES_AT_ONCE)
        )
    )
    encoded = pa.concat_arrays(
        [chunk.dictionary for chunk in words]
    ).dictionary_encode()
    index_maps = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(chunk.dictionary) for chunk in words]),
    )
    parcels, positions = _shard_words(encoded, n_parcels)

    # Split into byte planes, least significant first: the high bytes are mostly zero and compress well.
    chunk_bytes = [
        positions[remap][chunk.indices.to_numpy()].view(np.uint8)
        for remap, chunk in zip(index_maps, words)
    ]
    byte_planes = np.concatenate(
        [chunk[byte::4] for byte in range(4) for chunk in chunk_bytes]
    )
    return pa.record_batch(
        {
            "parcels": _to_single_list_array(parcels),
            "positions": to_binary_array(byte_planes, np.array([0, len(byte_planes)])),
            "word_counts": _to_single_list_array(np.concatenate(counts)),
            "rows": _to_single_list_array(batch["row"]),
        }
    )


def _shard_words(
    words: pa.DictionaryArray, n_parcels: int
) -> tuple[pa.Array, np.ndarray]:
    """Hash-partition distinct words and return the parcels and each word's position in ``_round_robin_order``.

    Words in a parcel are space-delimited, which is safe because normalised text contains no spaces. Frequent words
    are sorted first so that they get small positions.
    """
    distinct_words = words.dictionary
    hashes = map(
        xxhash.xxh32_intdigest,
        distinct_words.view(pa.binary()).to_numpy(zero_copy_only=False),
    )
    parcel_by_word = np.fromiter(hashes, np.int64, len(distinct_words)) % n_parcels
    order = np.lexsort((-np.bincount(words.indices.to_numpy()), parcel_by_word))
    parcel_ids, sizes = np.unique(parcel_by_word, return_counts=True)
    joined_words = pc.binary_join(
        to_list_array(distinct_words.take(order), lengths_to_offsets(sizes)), " "
    )
    positions = np.argsort(order[_round_robin_order(sizes)]).astype("<i4")
    return (
        pa.StructArray.from_arrays(
            [parcel_ids.astype(np.int32), joined_words], ["parcel", "words"]
        ),
        positions,
    )


def _round_robin_order(parcel_sizes: np.ndarray) -> np.ndarray:
    """Return indices that select the first word of every parcel, then the second, and so on."""
    return np.argsort(positions_in_runs(parcel_sizes), kind="stable")


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return to_list_array(values, [0, len(values)])


class _WordSplitter:
    def __init__(self, proto: bytes, pairs: np.ndarray):
        self.model = SentencePieceProcessor(model_proto=proto)
        self.verbatim_model = SentencePieceProcessor(
            model_proto=proto + IDENTITY_NORMALIZER
        )
        self.may_cut = np.ones(2**PAIR_SLOT_BITS, bool)
        self.may_cut[pairs] = False

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise and split texts, returning the dictionary-encoded words and the word count per text."""
        normalised = [self.model.normalize(text) for text in texts.to_pylist()]
        joined_text = "".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.ones(len(joined_text) + 1, bool)
        is_boundary[1:-1] = self.may_cut[_hash_char_pairs(joined_text)]
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        is_too_long = np.diff(boundaries) > MAX_WORD_LENGTH
        for start, stop in zip(
            boundaries[:-1][is_too_long], boundaries[1:][is_too_long]
        ):
            is_boundary[start + self._piece_ends(joined_text[start:stop])] = True
        boundaries = np.flatnonzero(is_boundary)

        data = np.frombuffer(joined_text.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        words = to_binary_array(data, byte_offsets[boundaries]).view(pa.string())
        return words.dictionary_encode(), np.diff(
            np.searchsorted(boundaries, text_offsets)
        )

    def _piece_ends(self, word: str) -> np.ndarray:
        """Return offsets at which a word too long for the lattice can be split without changing its segmentation."""
        model = self.verbatim_model

        def count_chars(piece: str) -> int:
            # With byte fallback, count only a character's leading byte and skip UTF-8 continuation bytes.
            return (
                int(piece[3] not in "89AB")
                if model.is_byte(model.piece_to_id(piece))
                else len(piece)
            )

        return np.minimum(
            list(accumulate(map(count_chars, model.encode(word, out_type=str)))),
            len(word),
        )


def _collect_shard_ids(
    id_type: str, parcels: pa.Table, segmented: pa.Table
) -> pa.Table:
    """Return each parcel's concatenated piece ids and the number of ids per word."""
    words = pc.split_pattern(parcels["words"].combine_chunks(), " ")
    ids = (
        segmented["ids"]
        .combine_chunks()
        .take(pc.index_in(words.flatten(), segmented["word"]))
    )
    counts = ids.value_lengths().to_numpy()
    offsets = words.offsets.to_numpy()
    return (
        parcels.select(["block", "parcel"])
        .append_column("counts", to_binary_array(counts.astype(np.uint8), offsets))
        .append_column(
            "ids",
            to_binary_array(
                ids.flatten().to_numpy().astype(id_type),
                lengths_to_offsets(counts)[offsets],
            ),
        )
    )


def _assemble_documents(
    id_type: str, decoding_table: pa.Array | None, block: pa.Table, answers: pa.Table
) -> pa.Table:
    release_memory()
    answers = answers.sort_by("parcel")
    id_counts, parcel_offsets = flatten_bytes(answers["counts"])
    ids_by_word = to_list_array(
        flatten_bytes(answers["ids"])[0].view(id_type).astype(np.int32),
        lengths_to_offsets(id_counts),
    )
    ids_by_word = ids_by_word.take(_round_robin_order(np.diff(parcel_offsets)))

    byte_planes = flatten_bytes(block["positions"])[0].reshape(4, -1)
    rows = block["rows"][0].values
    word_counts = block["word_counts"][0].values.to_numpy()
    offsets = lengths_to_offsets(word_counts)
    tables = []
    for chunk in chunk_by_size(word_counts, IDS_AT_ONCE):
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        positions = (
            np.stack(byte_planes[:, chunk_offsets[0] : chunk_offsets[-1]], axis=1)
            .view("<i4")
            .ravel()
        )
        columns = {
            "ids": concat_lists(
                ids_by_word.take(positions), chunk_offsets - chunk_offsets[0]
            )
        }
        if decoding_table is not None:
            columns["text"] = _decode(decoding_table, columns["ids"])
        tables.append(pa.table(columns | {"row": rows[chunk]}))
    return pa.concat_tables(tables)


def _lengths(ids: pa.Array) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()


def _decode(table: pa.Array, ids: pa.Array) -> pa.Array:
    empty_id = len(table) // 2 - 1
    offsets = lengths_to_offsets(_lengths(ids))
    flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
    flat_ids = np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)

    nonempty_indices = np.append(
        np.flatnonzero((pc.binary_length(table).to_numpy() > 0)[flat_ids]),
        len(flat_ids),
    )
    leading_indices = nonempty_indices[np.searchsorted(nonempty_indices, offsets[:-1])]
    flat_ids[leading_indices[leading_indices < offsets[1:]]] += empty_id + 1

    data, byte_offsets = flatten_bytes(table.take(flat_ids))
    return pa.array(
        [
            raw.decode(errors="replace")
            for raw in to_binary_array(data, byte_offsets[offsets]).to_pylist()
        ]
    )
