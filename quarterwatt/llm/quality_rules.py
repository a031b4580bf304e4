"""Rule-based quality filtering using text statistics and per-host boilerplate line detection.

Implemented entirely with Spark SQL expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from quarterwatt.llm import documents
from quarterwatt.operators.joins import broadcast_if_small, look_up
from quarterwatt.session import staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    # A text fails if it has fewer than min_words, or more than max_repeat_percent of its words are in repeated n-grams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if its document frequency within a host exceeds both this count and this fraction.
    max_line_documents: int = 3
    max_line_share: float = 0.01
    # A document is rejected if more than this percentage of its words are boilerplate.
    max_removed_percent: int = 50
    host: str = "source"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and the columns from ``add_text_statistics`` and ``remove_boilerplate``.

        ``base_failed`` is true if the original text is too short or too repetitive. ``kept`` is true if it passes
        those checks and the boilerplate limit. Null or empty text has no words and fails. Values exactly at a
        threshold pass. All rows are preserved, including duplicates and null ids. Empty input gives empty output.
        """
        n_words = col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        exceeds_boilerplate_limit = (
            100 * col("n_removed_words") > self.max_removed_percent * n_words
        )
        cleaned_df = self._without(
            add_text_statistics(docs), self._boilerplate_lines(docs)
        )
        return cleaned_df.withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & ~exceeds_boilerplate_limit,
            }
        )

    def remove_boilerplate(self, docs: DataFrame) -> DataFrame:
        """Add ``clean_text`` (the text without its host's boilerplate), ``n_removed_lines`` and ``n_removed_words``.

        Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace. Blank lines are
        preserved. Identical documents count once, so mirrored pages are left for deduplication to handle. Rows
        with a null host are grouped as one host. Null text stays null.
        """
        return self._without(docs, self._boilerplate_lines(docs))

    def _without(self, docs: DataFrame, boilerplate_df: DataFrame) -> DataFrame:
        """Add ``clean_text`` and the removal counts for the lines listed in ``boilerplate_df``.

        Only ``clean_text`` reads the text after the join, so selecting just the quality flags avoids shuffling it.
        """

        def build_columns(match: Column) -> dict[str, Column]:
            def join_remaining_lines(lines: Column) -> Column:
                indices = array_except(
                    sequence(lit(0), size(lines) - 1), match["lines"]
                )
                return array_join(transform(indices, lambda index: lines[index]), "\n")

            return {
                "clean_text": when(match.isNull(), col("text")).otherwise(
                    _let(split("text", "\n"), join_remaining_lines)
                ),
                "n_removed_lines": when(match.isNull(), 0)
                .otherwise(size(match["lines"]))
                .cast("long"),
                "n_removed_words": coalesce(match["n_words"], lit(0)),
            }

        lookup_df = broadcast_if_small(
            staged(boilerplate_df, "boilerplate"), row_bytes=104 + 4 * size("lines")
        )
        return documents.join_results(
            docs, documents.row_key(self.host), lookup_df, build_columns
        )

    def _boilerplate_lines(self, docs: DataFrame) -> DataFrame:
        """Return the boilerplate line indices (``lines``) and their ``n_words`` per affected document ``key``."""
        line_hashes = transform(
            split(documents.text(), "\n"), lambda line: _hash_line(col(self.host), line)
        )
        key_columns = [
            documents.row_key(self.host).alias("key"),
            xxhash64(self.host).alias("host"),
        ]
        hashed_df = staged(
            docs.select(*key_columns, line_hashes.alias("lines")), "line-hashes"
        )

        distinct_df = hashed_df.select(
            "key.content", "host", col("lines.line").alias("hashes")
        ).distinct()
        host_counts_df = hashed_df.groupBy("host").agg(
            count_distinct("key.content").alias("host_documents")
        )
        repeated_df = (
            distinct_df.select(
                "host", explode(array_distinct(array_compact("hashes"))).alias("line")
            )
            .groupBy("host", "line")
            .agg(count("*").alias("documents"))
            .where(col("documents") > self.max_line_documents)
        )
        is_frequent = col("documents") > self.max_line_share * col("host_documents")
        frequent_df = staged(
            look_up(repeated_df, host_counts_df, "host")
            .where(is_frequent)
            .select("line"),
            "frequent-lines",
        )
        return (
            hashed_df.select("key", posexplode("lines").alias("number", "hashed"))
            .select("key", "number", "hashed.*")
            .join(broadcast_if_small(frequent_df, row_bytes=16), "line", "semi")
            .select("key", "number", "n_words")
            .distinct()
            .groupBy("key")
            .agg(
                collect_list("number").alias("lines"), F.sum("n_words").alias("n_words")
            )
        )


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each full text. Words are split on ASCII whitespace; null text has no words.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_symbols``: characters typical of markup and tables.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    words_col = documents.temp_column_name(docs, "words")
    temp_col = documents.temp_column_name(docs, "windows")
    non_blank_lines = F.filter(
        split(documents.text(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = struct(
        size(words_col).alias("n_words"),
        length(concat_ws("", words_col)).alias("word_chars"),
        regexp_count(documents.text(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
        _let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ).alias("n_dup_lines"),
        _repeated_words(col(words_col), col(temp_col)).alias("n_repeat_words"),
    )
    stats_df = (
        docs.withColumn(
            words_col,
            documents.prevent_inlining(
                regexp_extract_all(documents.text(), lit(WORD_PATTERN), 0)
            ),
        )
        .withColumn(temp_col, documents.prevent_inlining(_hash_windows(col(words_col))))
        .withColumn(temp_col, documents.prevent_inlining(sort_array(temp_col)))
        .withColumn(temp_col, documents.prevent_inlining(stats))
    )
    names = stats_df.schema[temp_col].dataType.names
    return stats_df.withColumns(
        {name: col(temp_col)[name].cast("long") for name in names}
    ).drop(words_col, temp_col)


def _hash_line(host: Column, line: Column) -> Column:
    """Return a struct of the normalised line's per-host hash and ``n_words``, or null for a blank line."""

    def build_line_struct(normalised: Column) -> Column:
        n_spaces = octet_length(normalised) - octet_length(
            replace(normalised, lit(" "))
        )
        line_struct = struct(
            xxhash64(host, normalised).alias("line"), (n_spaces + 1).alias("n_words")
        )
        return when(normalised != "", line_struct)

    collapsed = regexp_replace(
        regexp_replace(lower(line), "[0-9]+", "0"), r"\s{2,}|[\x09-\x0D]", " "
    )
    return _let(trim(collapsed), build_line_struct)


def _hash_windows(words: Column) -> Column:
    """Encode each word n-gram as a long, with its hash in the high 32 bits and its position in the low 32 bits."""

    def encode_window(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS))), 32
            )
            + start
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    return when(
        size(words) >= WINDOW_WORDS, transform(starts, encode_window)
    ).otherwise(array())


def _repeated_words(words: Column, sorted_windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Hashes narrow the search to a few candidates, which are then sorted and compared as text to rule out collisions.
    """

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(2**32 - 1).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(text.alias("text"), start.alias("start"))

    candidates = _filter_adjacent_duplicates(
        sorted_windows, lambda window: shiftright(window, 32)
    )
    duplicates = _let(
        sort_array(transform(candidates, decode_window)),
        lambda windows: _filter_adjacent_duplicates(
            windows, lambda window: window["text"]
        ),
    )
    positions = transform(
        duplicates,
        lambda window: sequence(window["start"], window["start"] + WINDOW_WORDS - 1),
    )
    return size(array_distinct(flatten(positions)))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_duplicate(item: Column, index: Column) -> Column:
        return (key(item) == key(get(items, index - 1))) | (
            key(item) == key(get(items, index + 1))
        )

    return F.filter(items, has_adjacent_duplicate)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often ``body`` or its lambdas reference it."""
    return transform(array(value), body)[0]
