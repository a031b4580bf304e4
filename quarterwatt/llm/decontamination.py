"""Detect benchmark passages in training documents using spaced seeds, tolerating token substitutions.

A seed is the hash of the tokens that a fixed mask selects from a text, ignoring those in between. The masks are chosen
so that every qualifying overlap leaves at least one seed intact (Kucherov, Noé and Roytberg, "Multiseed Lossless
Filtration", 2005). Documents and items are joined on seed, and each hit is verified by comparing the tokens around it.

Implemented entirely with Spark SQL expressions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from quarterwatt.llm import documents
from quarterwatt.operators.joins import (
    BLOOM_FILTER_BYTES_PER_KEY,
    broadcast_if_small,
    fits_broadcast,
    bloom_filter_rows,
)
from quarterwatt.session import staged

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Documents and items are padded with different sentinel tokens, so padding never matches.
DOCUMENT_PADDING, ITEM_PADDING = 0, 1


@dataclass(frozen=True)
class SpacedSeeds:
    """Detects ``window`` consecutive tokens that match a benchmark item with at most ``substitutions`` mismatches.

    Tokens are lowercased runs of letters and digits. An item too short to reach that threshold must match in full.
    An item shorter than every mask never matches, because a match would be indistinguishable from chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self):
        if not max(map(len, self.masks)) <= self.window <= 32:
            raise ValueError("The window must hold every mask, and at most 32 tokens")
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window whose tokens {replaced} are replaced"
                )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Add ``contaminated`` and the sorted ``item_ids`` that each document overlaps with.

        Every row is preserved and checked on its own full text, even if its id is null or duplicated. Null or empty
        texts are never flagged, and an empty benchmark flags nothing. Empty input gives empty output. Items with
        identical tokens are deduplicated, keeping the lowest id.
        """
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        matches = staged(
            self._verified_hits(docs, benchmark).groupBy("key").agg(item_ids),
            "contaminated",
        )
        matches = broadcast_if_small(matches, row_bytes=96 + 8 * size("item_ids"))

        def build_output_columns(result: Column) -> dict[str, Column]:
            return {
                "contaminated": result.isNotNull(),
                "item_ids": coalesce(result["item_ids"], array()),
            }

        return documents.join_results(
            docs, documents.row_key(), matches, build_output_columns
        )

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per alignment of a benchmark item with a document, for review.

        The columns are ``doc_id``, ``item_id``, ``first_token`` and ``last_token``, the last two being the 0-based
        positions of the document's first and last matching tokens. Duplicate rows are reported once. Items with
        identical tokens are deduplicated, keeping the lowest id.
        """
        match_bits = col("agreeing")
        context_start = col("position") - self._reach
        first = bit_count(match_bits.bitwiseXOR(match_bits - 1)) - 1
        last = length(F.bin(match_bits)) - 1
        return (
            self._verified_hits(docs, benchmark)
            .groupBy("key", "item_id", col("position") - col("item_position"))
            .agg(
                F.min(context_start + first).alias("first_token"),
                F.max(context_start + last).alias("last_token"),
            )
            .select("key.doc_id", "item_id", "first_token", "last_token")
        )

    @property
    def _reach(self) -> int:
        """The maximum offset of a seed, in tokens, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def _verified_hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = (
            benchmark.select("item_id", _token_hashes().alias("tokens"))
            .groupBy("tokens")
            .agg(F.min("item_id").alias("item_id"))
            .withColumn(
                "needed", least(size("tokens"), lit(self.window - self.substitutions))
            )
        )
        index = self._seeds(items, ITEM_PADDING)
        index = staged(
            index.withColumnsRenamed(
                {"position": "item_position", "context": "item_context"}
            ),
            "seeds",
        )

        doc_tokens = docs.select(
            documents.row_key().alias("key"), _token_hashes().alias("tokens")
        )
        doc_seeds = self._seeds(doc_tokens, DOCUMENT_PADDING)
        if not fits_broadcast(index, BLOOM_FILTER_BYTES_PER_KEY):
            # This many seeds would saturate the Bloom filter below, so keep only those that occur in the corpus.
            present_seeds = bloom_filter_rows(
                doc_seeds.select("seed"), index, col("seed")
            ).distinct()
            index = staged(index.join(present_seeds, "seed", "semi"), "present-seeds")
        # The Bloom filter drops nearly all seeds map-side, which avoids shuffling the corpus.
        candidates = bloom_filter_rows(doc_seeds, index, col("seed"))
        hits = candidates.join(
            broadcast_if_small(index, row_bytes=64 + 8 * (self._reach + self.window)),
            "seed",
        )

        offsets = range(self._reach + self.window)
        match_bits = [
            when(col("context")[i] == col("item_context")[i], 1 << i).otherwise(0)
            for i in offsets
        ]
        windows = [
            col("equal").bitwiseAND((2**self.window - 1) << start)
            for start in range(self._reach + 1)
        ]
        matching_windows = [
            when(bit_count(bits) >= col("needed"), bits).otherwise(0)
            for bits in windows
        ]
        return (
            hits.withColumn(
                "equal",
                documents.prevent_inlining(sum(bit.cast("long") for bit in match_bits)),
            )
            .select(
                "key",
                "item_id",
                "position",
                "item_position",
                reduce(_bitwise_or, matching_windows).alias("agreeing"),
            )
            .where(col("agreeing") != 0)
        )

    def _seeds(self, tokenized_df: DataFrame, pad_token: int) -> DataFrame:
        """Explode ``tokens`` into one row per ``position`` and mask, with its ``seed`` and surrounding ``context``."""
        padding = array_repeat(lit(pad_token).cast("long"), self._reach)
        context_size = self._reach + self.window
        seeds = [
            xxhash64(
                lit(mask_index),
                *(
                    col("context")[self._reach + offset]
                    for offset in _mask_positions(mask)
                ),
            )
            for mask_index, mask in enumerate(self.masks)
        ]
        last_position = size("tokens") - context_size
        return (
            tokenized_df.withColumn(
                "tokens", documents.prevent_inlining(concat(padding, "tokens", padding))
            )
            .withColumn(
                "position",
                explode(when(last_position >= 0, sequence(lit(0), last_position))),
            )
            .withColumn("context", F.slice("tokens", col("position") + 1, context_size))
            .drop("tokens")
            .withColumn("seed", explode(array(*seeds)))
        )


def _mask_positions(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _token_hashes() -> Column:
    return transform(
        regexp_extract_all(lower(documents.text()), lit(TOKEN_PATTERN), 0),
        lambda t: xxhash64(t),
    )


def _bitwise_or(first: Column, second: Column) -> Column:
    return first.bitwiseOR(second)
