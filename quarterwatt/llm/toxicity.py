"""Toxicity classification using multiple-instance learning.

Labels are per document, but toxicity occurs in individual sentences. A logistic model scores each sentence from its
word and word-prefix features, called *cues*. A document is toxic if any of its sentences is, so sentence scores are
pooled with noisy-OR. Training through this pooling fits the sentence-level model from document-level labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, log, xxhash64

from quarterwatt.llm import documents
from quarterwatt.llm.arrays import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    run_indices,
    run_starts,
    chunk_texts,
)
from quarterwatt.operators.joins import broadcast_if_small
from quarterwatt.session import staged

SENTENCE_END_PATTERN = r"[.!?\n。！？]"
WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
# Prefixes of longer words, marked with a trailing hyphen, let the inflections of a word share features.
STEM_LENGTHS = range(3, 8)

# A cue's minimum count of toxic documents, and its minimum lift (rate in toxic documents relative to clean ones).
MIN_CUE_DOCUMENTS, MIN_CUE_LIFT = 3, 4
COUNT_BATCH_BYTES = 4 * 2**20
TRAINING_STEPS, STEP_SIZE = 300, 0.1
L1_PENALTY, L2_PENALTY = 0.2, 0.02
# Noisy-OR saturates once one sentence explains a label. Dropout at each step lets the model learn from the others.
SENTENCE_DROPOUT = 0.3

BAG_SCHEMA = "struct<n_sentences: long, sentences: array<array<int>>>"
PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    cues: list[str]
    weights: np.ndarray
    # Log-odds of a text without cues. The odds are divided among its sentences, so length alone cannot flag a text.
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_documents: int = 20_000,
        max_cues: int = 4096,
    ) -> "ToxicityModel":
        """Fit the model on documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

        Training uses a hash-based sample of at most ``max_documents`` ids. Spark selects the ``max_cues`` most
        informative cues and reduces each document to its per-sentence cues; only those are collected to the driver.
        Each weight is non-negative, so one word cannot cancel out another, and is capped at the cue's log lift.

        An id with both labels is treated as toxic, and rows are deduplicated. Null ids and labels are ignored. With no
        toxic examples, every text scores close to 0.
        """
        sample = (
            labels.where(col(label).isin(0, 1) & isnotnull("doc_id"))
            .groupBy(documents.doc_id())
            .agg(F.max(col(label).cast("long")).alias("toxic"))
            .join(docs.select(documents.doc_id()), "doc_id", "semi")
            .orderBy(xxhash64("doc_id"))
            .limit(max_documents)
        )
        sample = broadcast_if_small(staged(sample, "toxicity-labels"), row_bytes=24)
        texts = docs.select(documents.doc_id(), documents.text().alias("text"))
        examples = staged(texts.join(sample, "doc_id").distinct(), "toxicity-examples")

        cues, log_lifts = _select_features(examples, max_cues)
        bags = examples.select(
            "doc_id",
            "toxic",
            map_texts(partial(_build_bags, cues), col("text"), BAG_SCHEMA).alias("bag"),
        )
        bags = bags.select("doc_id", "toxic", "bag.*").toArrow().sort_by("doc_id")
        bias, weights = _train(bags, log_lifts)
        return cls(
            [cue for cue, weight in zip(cues, weights) if weight],
            weights[weights > 0],
            bias,
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each text's ``score``, ``predicted`` label (1 at or above the threshold) and ``offending`` sentences.

        For a flagged document, ``offending`` lists every sentence that reaches the threshold and always includes the
        highest-scoring one, with any ties. Each has a ``start`` and exclusive ``end`` in code points, and a ``score``.
        A row's score depends only on its full text, so null and duplicate ids have no effect. Empty input produces
        empty output. A text that is null or has no words scores 0.
        """
        prediction = map_texts(
            partial(self._verdicts, threshold), documents.text(), PREDICTION_SCHEMA
        )
        predicted_label = (prediction["score"] >= threshold).cast("int")
        return docs.withColumns(
            {
                "score": prediction["score"],
                "predicted": predicted_label,
                "offending": prediction["offending"],
            }
        )

    def _verdicts(self, threshold: float, texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.occurrences(self.cues)
        weight_sums = np.bincount(
            sentence_idx, self.weights[cue_idx], len(sentences.text)
        )
        log_odds = self.bias - np.log(sentences.counts[sentences.text]) + weight_sums
        hazards = np.logaddexp(0, log_odds)
        sentence_scores = -np.expm1(-hazards)
        doc_scores = 1 - np.exp(-np.bincount(sentences.text, hazards, len(texts)))

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.text, sentence_scores)
        is_offending = (
            sentence_scores
            >= np.where(
                doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
            )[sentences.text]
        )
        columns = [
            values[is_offending]
            for values in (sentences.starts, sentences.ends, sentence_scores)
        ]
        spans = pa.StructArray.from_arrays(columns, ["start", "end", "score"])
        offending = to_list_array(
            spans,
            lengths_to_offsets(
                np.bincount(sentences.text[is_offending], minlength=len(texts))
            ),
        )
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )


class _Sentences:
    """Sentences with at least one word in a batch of texts, each with its source ``text`` index and its offsets."""

    def __init__(self, texts: pa.Array):
        segments = pc.split_pattern_regex(texts, SENTENCE_END_PATTERN)
        text_idx = segments.value_parent_indices().to_numpy()
        # Every segment except the last in a text is followed by a one-character delimiter.
        offsets = lengths_to_offsets(pc.utf8_length(segments.flatten()).to_numpy() + 1)
        text_starts = offsets[segments.offsets.to_numpy()[text_idx]]
        ends = np.minimum(
            offsets[1:] - text_starts, pc.utf8_length(texts).to_numpy()[text_idx]
        )

        tokens = pc.split_pattern_regex(
            pc.utf8_lower(segments.flatten()), WORD_SEPARATOR_PATTERN
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        self.words = tokens.flatten().filter(is_word).dictionary_encode()
        n_words = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(text_idx),
        )

        has_word = n_words > 0
        self.sentence_of_word = run_indices(n_words[has_word])
        self.text = text_idx[has_word]
        self.starts = (offsets[:-1] - text_starts)[has_word]
        self.ends = ends[has_word]
        self.counts = np.bincount(self.text, minlength=len(texts))

    def forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their prefixes of each length, with null where a word is too short."""
        words = self.words.dictionary
        yield words
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "-", ""
            )
            yield pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)

    def occurrences(self, cues: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and cue index of every cue occurrence."""
        vocabulary = pa.array(cues, pa.string())
        indices = self.words.indices.to_numpy()
        cue_lookup = np.array(
            [
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
                for terms in self.forms()
            ]
        ).T
        match_positions = np.flatnonzero((cue_lookup >= 0).any(axis=1)[indices])
        match_idx, form_idx = np.nonzero(cue_lookup[indices[match_positions]] >= 0)
        return (
            self.sentence_of_word[match_positions[match_idx]],
            cue_lookup[indices[match_positions[match_idx]], form_idx],
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of each word and prefix, for toxic and clean texts separately."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], COUNT_BATCH_BYTES):
            sentences = _Sentences(batch["text"][chunk])
            is_toxic = batch["toxic"][chunk].to_numpy() == 1
            for terms in sentences.forms():
                terms = terms.dictionary_encode()
                term_idx = (
                    terms.indices.fill_null(-1)
                    .to_numpy()[sentences.words.indices.to_numpy()]
                    .astype(np.int64)
                )
                pairs = np.sort(
                    (term_idx << 32 | sentences.text[sentences.sentence_of_word])[
                        term_idx >= 0
                    ]
                )
                term_idx, text_idx = np.divmod(pairs[run_starts(pairs)], 2**32)
                counts = np.bincount(
                    2 * term_idx + is_toxic[text_idx],
                    minlength=2 * len(terms.dictionary),
                )
                yield pa.record_batch(
                    {
                        "cue": terms.dictionary,
                        "toxic": counts[1::2],
                        "clean": counts[::2],
                    }
                )


def _select_features(
    examples: DataFrame, max_cues: int
) -> tuple[list[str], np.ndarray]:
    """Return the top cues and their log lifts (the log ratio of their rates in toxic and clean documents)."""
    n_toxic, n_clean = examples.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    toxic_count = col("toxic")
    lift = toxic_count / max(n_toxic, 1) / ((col("clean") + 1) / (n_clean + 1))
    rows = (
        examples.mapInArrow(_count_terms, "cue string, toxic long, clean long")
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((toxic_count >= MIN_CUE_DOCUMENTS) & (lift >= MIN_CUE_LIFT))
        .withColumn("log_lift", log(lift))
        .orderBy(desc(toxic_count * col("log_lift")), "cue")
        .take(max_cues)
    )
    return [row.cue for row in rows], np.array([row.log_lift for row in rows])


def _build_bags(cues: list[str], texts: pa.Array) -> pa.Array:
    """Build one bag per text: its sentence count and the cue indices of each sentence that contains a cue."""
    sentences = _Sentences(texts)
    sentence_idx, cue_idx = sentences.occurrences(cues)
    starts = run_starts(sentence_idx)
    counts_per_text = np.bincount(
        sentences.text[sentence_idx[starts]], minlength=len(texts)
    )
    sentence_cues = to_list_array(
        to_list_array(cue_idx.astype(np.int32), np.append(starts, len(cue_idx))),
        lengths_to_offsets(counts_per_text),
    )
    return pa.StructArray.from_arrays(
        [sentences.counts, sentence_cues], ["n_sentences", "sentences"]
    )


def _train(bags: pa.Table, max_weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the bias and weights with Adam, maximising the regularised noisy-OR likelihood of the labels."""
    bags = bags.filter(pc.greater(bags["n_sentences"], 0))
    is_toxic = bags["toxic"].to_numpy() == 1
    n_sentences = bags["n_sentences"].to_numpy()
    sentence_cues = bags["sentences"].combine_chunks()
    n_with_cues = sentence_cues.value_lengths().to_numpy()
    sentence_idx = run_indices(sentence_cues.flatten().value_lengths().to_numpy())
    cue_idx = sentence_cues.flatten().flatten().to_numpy()
    # Sentences without cues are equivalent, so they are appended as one weighted instance per bag.
    bag_idx = np.concatenate([run_indices(n_with_cues), np.arange(len(bags))])
    instance_counts = np.concatenate(
        [np.ones(n_with_cues.sum()), n_sentences - n_with_cues]
    )
    log_bag_size = np.log(n_sentences)[bag_idx]
    rng = np.random.default_rng(0)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[1:]
        keep_mask = rng.random(len(bag_idx)) >= SENTENCE_DROPOUT
        log_odds = (
            parameters[0]
            - log_bag_size
            + keep_mask * np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        )
        hazards = np.logaddexp(0, log_odds)
        bag_hazards = np.bincount(bag_idx, instance_counts * hazards, len(bags)).clip(
            1e-12, 50
        )
        logit_grads = (
            np.where(is_toxic, -1 / np.expm1(bag_hazards), 1)[bag_idx]
            * instance_counts
            * -np.expm1(-hazards)
        )
        weight_grads = (
            np.bincount(cue_idx, (keep_mask * logit_grads)[sentence_idx], len(weights))
            + L1_PENALTY
            + L2_PENALTY * weights
        )
        return np.append(logit_grads.sum(), weight_grads)

    parameters = np.append(-5.0, np.zeros(len(max_weights)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, TRAINING_STEPS + 1):
        grad = compute_gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        parameters -= (
            STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[1:] = parameters[1:].clip(0, max_weights)
    return float(parameters[0]), parameters[1:]
