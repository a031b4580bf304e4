"""What all corpus operators assume about a table of documents.

It has an integer ``doc_id`` and a ``text``, and may have any other columns. Neither need be unique or filled. An
operator that adds columns replaces those of the same name and passes all others through.
"""

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
)


def text() -> Column:
    """The text, with null read as empty."""
    return coalesce(col("text"), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def row_key(*also: str) -> Column:
    """A join key that tells rows apart even where their ids are null or repeated; equal rows share it."""
    return struct(doc_id(), xxhash64(text(), *also).alias("content"))


def count_text_bytes(docs: DataFrame) -> int:
    """The size of all texts in UTF-8. It is measured now."""
    return docs.agg(F.sum(octet_length(text()))).first()[0] or 0


def temp_column_name(docs: DataFrame, stem: str) -> str:
    """A name for a temporary column."""
    taken = {column.lower() for column in docs.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def prevent_inlining(value: Column) -> Column:
    """The same value, as a column that the optimizer cannot copy into the filters and lambdas that use it."""
    return explode(array(value))


def join_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add ``columns`` made from the row of ``results`` with the document's ``key``, which is null if there is none."""
    own_key = temp_column_name(docs, "key")
    name = temp_column_name(docs, "result")
    # With the key as a column, a text that nothing else needs is pruned before the join can shuffle it.
    keyed = docs.withColumn(own_key, key)
    wrapped = results.select(struct("*").alias(name))
    joined = keyed.join(wrapped, col(own_key) == col(name)["key"], "left")
    return joined.withColumns(dict(columns(col(name)))).drop(own_key, name)


def get_tokenizer_path(name: str) -> str:
    """The path of a vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Pass the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
