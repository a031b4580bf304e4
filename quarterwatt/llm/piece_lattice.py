"""Segment words into pieces using a lattice built from DataFrame operations.

All short substrings of a word are joined to the piece table. The matches form the edges of the word's lattice, and the
Viterbi algorithm finds the minimum-cost path. This is sufficient for a unigram model. BPE scores are merge ranks and
cannot be meaningfully summed, so a BPE lattice is first pruned of edges that conflict with the merge order.

A word's candidate boundaries are stored as a bitmask in one long. Each edge is also bit-packed into one long.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    element_at,
    explode,
    get,
    getbit,
    isnotnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from quarterwatt.llm.documents import prevent_inlining

MAX_WORD_LENGTH = 62
# Also limits the size of the broadcast piece table.
MAX_PIECES = 2**20


@dataclass(frozen=True)
class _BitField:
    """A bit field within a packed edge."""

    shift: int
    bits: int

    def put(self, value: Column) -> Column:
        return shiftleft(value.cast("long"), self.shift)

    def of(self, edge: Column) -> Column:
        return shiftright(edge, self.shift).bitwiseAND(2**self.bits - 1).cast("int")


# This layout makes packed edges sort in BPE merge order: best rank first, then left to right.
_COST = _BitField(32, 31)
_STOP = _BitField(26, 6)
_LENGTH = _BitField(20, 6)
_ID = _BitField(0, 20)


@dataclass(frozen=True)
class Lattice:
    # Columns: ``piece``, ``id`` and ``cost`` (an integer from 0 to 2^31 - 1).
    pieces: DataFrame
    longest_piece: int
    follows_merges: bool
    unknown_id: int
    unknown_cost: int
    # Id of byte 0 (byte ids are consecutive), or None if the model has no byte fallback.
    first_byte_id: int | None

    def segment(self, words: DataFrame) -> DataFrame:
        """Add ``ids`` to distinct rows with a ``word``. Nothing is shuffled if they are partitioned by any column."""
        start = col("start")
        length = col("length")
        size = col("size")
        substrings = (
            words.withColumn("size", F.length("word"))
            .withColumn("start", explode(sequence(lit(0), size - 1)))
            .withColumn(
                "length",
                explode(sequence(lit(1), least(size - start, lit(self.longest_piece)))),
            )
            .withColumn("piece", substring("word", start + 1, length))
        )
        # Keep out-of-vocabulary characters as edges so that a path always exists.
        edges = substrings.join(broadcast(self.pieces), "piece", "left").where(
            isnotnull("id") | (length == 1)
        )
        cost = coalesce("cost", lit(self.unknown_cost))
        piece_id = coalesce("id", lit(self.unknown_id))
        packed_edge = (
            _COST.put(cost)
            + _STOP.put(start + length)
            + _LENGTH.put(length)
            + _ID.put(piece_id)
        )
        # If inlined into the aggregation, the packing expression would be interpreted instead of using codegen.
        edges = edges.withColumn("edge", prevent_inlining(packed_edge))
        lattices = edges.groupBy(words.columns).agg(collect_list("edge").alias("edges"))

        all_boundaries = _mask_below(F.length("word")) + _bit(F.length("word"))
        boundaries = (
            _apply_bpe_merges(col("edges"), all_boundaries)
            if self.follows_merges
            else all_boundaries
        )
        # Bind the boundaries to a lambda variable to avoid recomputing them for every edge.
        ids = transform(
            array(boundaries),
            lambda boundaries: self._viterbi(col("edges"), boundaries),
        )[0]
        return lattices.select(*words.columns, ids.alias("ids"))

    def _viterbi(self, edges: Column, boundaries: Column) -> Column:
        """Return the piece ids on the minimum-cost path, scanning the edges between ``boundaries`` left to right."""

        def node_index(position: Column) -> Column:
            return bit_count(boundaries.bitwiseAND(_mask_below(position)))

        def make_step(e: Column) -> Column:
            return struct(
                node_index(_STOP.of(e)).alias("to"),
                node_index(_start(e)).alias("via"),
                e.alias("edge"),
            )

        def make_path(cost: Column, prev_node: Column, ids: Column) -> Column:
            # The field order breaks cost ties in favour of the path with the longer last piece.
            return struct(
                cost.cast("long").alias("cost"),
                prev_node.alias("via"),
                ids.alias("ids"),
            )

        def relax_edge(paths: Column, step: Column) -> Column:
            prefix, edge = paths[step["via"]], step["edge"]
            extended = make_path(
                prefix["cost"] + _COST.of(edge),
                step["via"],
                concat(prefix["ids"], self._ids(edge)),
            )
            best_path = least(get(paths, step["to"]), extended)
            return concat(F.slice(paths, 1, step["to"]), array(best_path))

        steps = sort_array(
            transform(
                F.filter(edges, lambda edge: _is_on_boundaries(edge, boundaries)),
                make_step,
            )
        )
        empty_path = make_path(lit(0), lit(0), array().cast("array<int>"))
        return aggregate(
            steps,
            array(empty_path),
            relax_edge,
            lambda paths: element_at(paths, -1)["ids"],
        )

    def _ids(self, edge: Column) -> Column:
        piece_ids = array(_ID.of(edge))
        if self.first_byte_id is None:
            return piece_ids
        hex_bytes = regexp_extract_all(
            F.hex(substring("word", _start(edge) + 1, 1)), lit(".."), 0
        )
        byte_ids = transform(
            hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + self.first_byte_id
        )
        return when(_ID.of(edge) == self.unknown_id, byte_ids).otherwise(piece_ids)


def _apply_bpe_merges(edges: Column, boundaries: Column) -> Column:
    """Return the boundaries left after merging in rank order. An edge applies if it spans exactly two symbols."""

    def merge(mask: Column, edge: Column) -> Column:
        interior = mask.bitwiseAND(_bit(_STOP.of(edge)) - _bit(_start(edge) + 1))
        return when(
            _is_on_boundaries(edge, mask) & (bit_count(interior) == 1), mask - interior
        ).otherwise(mask)

    return aggregate(
        sort_array(F.filter(edges, lambda edge: _LENGTH.of(edge) > 1)),
        boundaries,
        merge,
    )


def _is_on_boundaries(edge: Column, boundaries: Column) -> Column:
    return (getbit(boundaries, _STOP.of(edge)) == 1) & (
        getbit(boundaries, _start(edge)) == 1
    )


def _start(edge: Column) -> Column:
    return _STOP.of(edge) - _LENGTH.of(edge)


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _mask_below(position: Column) -> Column:
    return _bit(position) - 1
