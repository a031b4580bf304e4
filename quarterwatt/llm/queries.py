"""Predefined reports that run each corpus operator on the full ``documents`` table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from quarterwatt.llm import documents
from quarterwatt.llm.decontamination import SpacedSeeds
from quarterwatt.llm.languages import LanguageModel
from quarterwatt.llm.pieces import PieceModel
from quarterwatt.llm.quality_classifier import (
    QuadraticDiscriminant,
    document_statistics,
)
from quarterwatt.llm.quality_rules import QualityRules
from quarterwatt.llm.repeats import remove_repeats
from quarterwatt.llm.secret_scan import PATTERNS, find_secrets
from quarterwatt.llm.simhash import find_near_duplicate_groups
from quarterwatt.llm.token_files import read_token_files, write_token_files
from quarterwatt.llm.toxicity import ToxicityModel
from quarterwatt.session import new_work_dir, staged


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings shared with earlier documents, and hash the remaining bytes."""
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language mix, holding out 25% of documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_held_out(2, folds=4)
    predictions_df = LanguageModel.fit(docs.where(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "languages"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the minimum id in its connected component.

    Documents are linked if the Hamming distance between their fingerprints is at most 4.
    """
    groups_df = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_and_verify(read_table(spark, folder, "documents"))


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, ``ids`` and ``round_trip`` (whether decoding restores the text) per row."""
    texts_df = docs.select(
        "doc_id", "text", xxhash64(documents.text()).alias("checksum")
    )
    encoded_df = PieceModel(model_path).encode(texts_df, decode_again=True)
    is_lossless = xxhash64("text") == col("checksum")
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        is_lossless.alias("round_trip"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, then read them back to report each document's offset, length and checksum."""
    path = new_work_dir(spark, "token-files")
    tokenizer_path = documents.get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_path, end_id=1
    )
    tokens_df = read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, quality flags and boilerplate removal counts."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = QualityRules().judge(read_table(spark, folder, "documents"))
    return quality_df.select(
        "doc_id",
        *stat_columns,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out 20% of labels from training."""
    is_held_out = _is_held_out(0, folds=5)
    docs = read_table(spark, folder, "documents")
    features_df = staged(
        docs.select("doc_id", document_statistics(col("text")).alias("statistics")),
        "statistics",
    )
    labels_df = (
        read_table(spark, folder, "labels")
        .where(~is_held_out)
        .select("doc_id", "quality")
        .distinct()
    )
    model = QuadraticDiscriminant.fit(
        features_df.join(labels_df, "doc_id"), "statistics", "quality"
    )
    scored_df = features_df.select(
        "doc_id", is_held_out, model.score("statistics").alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic sentences, holding out 20% of labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_held_out(0, folds=5)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out, "score", "predicted", "offending"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching item ids."""
    flagged_df = SpacedSeeds().flag(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "item_ids")


def _is_held_out(fold: int, folds: int) -> Column:
    """Return a ``held_out`` flag for documents in ``fold``. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold).alias("held_out")
    )
