"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema, with ``n_chars``
recomputed wherever the text changes. Any extra columns are dropped. Empty input produces empty output at every
stage, and texts are never truncated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from quarterwatt.llm.decontamination import SpacedSeeds
from quarterwatt.llm.quality_rules import QualityRules
from quarterwatt.llm.queries import encode_and_verify, read_table
from quarterwatt.llm.secret_scan import redact_secrets
from quarterwatt.llm.simhash import drop_near_duplicates
from quarterwatt.session import staged

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate, and strip boilerplate from the rest.

    Null and empty texts are dropped. Null ids and duplicate rows are kept, and rows without a source count as one host.
    """
    valid_df = QualityRules().judge(docs.select(DOCUMENT_COLUMNS)).where("kept")
    return _replace_text(
        valid_df, col("clean_text"), has_changed=col("n_removed_lines") > 0
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows collapse to one, texts with no words form a single cluster, and null ids sort last.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Null texts, null ids and uncontaminated duplicates are kept."""
    flagged_df = SpacedSeeds().flag(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~col("contaminated")).select(DOCUMENT_COLUMNS)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    redacted_df = redact_secrets(docs.select(DOCUMENT_COLUMNS))
    return _replace_text(redacted_df, col("text"), has_changed=size("secrets") > 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids and whether they round-trip. Null text is treated as empty and has no ids."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(docs: DataFrame, text: Column, has_changed: Column) -> DataFrame:
    n_chars = when(has_changed, length(text)).otherwise(col("n_chars"))
    return docs.withColumns({"text": text, "n_chars": n_chars}).select(DOCUMENT_COLUMNS)
