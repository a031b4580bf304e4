"""Language identification for documents that may mix languages.

A document is modelled as a sequence of short segments, each drawn from one language's byte n-gram model.
Expectation-maximisation (EM) estimates the proportions, and a penalised likelihood selects the number of languages.
The approach follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (TACL 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterwatt.llm import documents
from quarterwatt.llm.arrays import (
    flatten_bytes,
    byte_ngrams,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    positions_in_runs,
    chunk_texts,
)

UNDETERMINED = "und"

# Byte bigrams are indexed directly by value. The 4-grams are hashed into the slots that follow.
PAIR_SLOTS, QUAD_BITS = 2**16, 17
SLOTS = PAIR_SLOTS + 2**QUAD_BITS
# Each byte appears in two bigrams and four 4-grams, but should count as evidence only once.
NGRAMS_PER_BYTE = 6
SEGMENT_BYTES = 32
# Fraction of each language's probability mass spread uniformly over all n-grams, including unseen ones.
SMOOTHING = 0.01
# Cap on the log-likelihood ratio, in nats, that a single segment can contribute against a language.
MAX_EVIDENCE = 30
EM_STEPS = 12
# Limits the model to 200 MB, since it is collected to the driver and sent to every task.
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, languages: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    # One row per language, one column per n-gram slot.
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, label_col: str = "lang") -> "LanguageModel":
        """Fit the model by counting n-grams per language.

        Rows with a null label or no letters are ignored. Duplicate rows are counted each time they occur.
        """
        examples = docs.select(
            col(label_col).cast("string").alias("lang"), documents.text().alias("text")
        ).dropna()
        if examples.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(
                f"{label_col} has more than {MAX_LANGUAGES} different values"
            )
        partial_counts = examples.mapInArrow(
            _count_ngrams, "lang string, slot long, n long"
        )
        # Safe to collect: at most one row per language and slot, regardless of corpus size.
        counts = (
            partial_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
        )
        languages = sorted(counts["lang"].unique().to_pylist())
        log_probs = [
            _estimate_log_probs(counts.filter(pc.equal(counts["lang"], language)))
            for language in languages
        ]
        return cls(languages, np.array(log_probs, np.float32).reshape(-1, SLOTS))

    def identify(
        self, docs: DataFrame, max_languages: int = 4, penalty: float = 10.0
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``languages`` columns, based only on each row's full text.

        ``languages`` lists the selected languages by descending share, with ties broken alphabetically.
        ``lang_pred`` is the top language, and ``score`` is its share multiplied by its probability relative to the
        unselected languages. Each additional language must improve the log-likelihood by ``penalty`` plus half the
        log of the segment count.

        Texts that are null or contain no letters get ``und``, a score of 0 and an empty list, as do all texts if the
        model had no training data. Duplicate rows are preserved, and empty input produces empty output.
        """
        prediction = map_texts(
            partial(self._predict, max_languages, penalty),
            documents.text(),
            PREDICTION_SCHEMA,
        )
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "languages")}
        )

    def _predict(self, max_languages: int, penalty: float, texts: pa.Array) -> pa.Array:
        labels = np.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        is_scorable = _has_letter(texts) & bool(self.languages)
        if is_scorable.any():
            mixture = _Mixture(*self._segment_likelihoods(texts.filter(is_scorable)))
            best_shares = mixture.best_shares(max_languages, penalty)
            shares[is_scorable, :-1], scores[is_scorable] = (
                best_shares.T,
                mixture.confidence(best_shares),
            )

        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, axis=1)
        entries = pa.StructArray.from_arrays(
            [labels[order[ranked > 0]], ranked[ranked > 0]], ["lang", "share"]
        )
        top_labels = np.where(is_scorable, labels[order[:, 0]], UNDETERMINED)
        columns = [
            top_labels,
            scores,
            to_list_array(entries, lengths_to_offsets((ranked > 0).sum(axis=1))),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])

    def _segment_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-language segment likelihoods relative to the best language, and the segment count per text."""
        pairs, quads, offsets = _ngram_slots(texts)
        n_segments = -(-np.diff(offsets) // SEGMENT_BYTES)
        starts = np.repeat(
            offsets[:-1], n_segments
        ) + SEGMENT_BYTES * positions_in_runs(n_segments)
        logp = np.array(
            [
                np.add.reduceat(row.take(pairs) + row.take(quads), starts)
                for row in self.log_probabilities
            ]
        )
        return (
            np.exp(
                np.maximum((logp - logp.max(axis=0)) / NGRAMS_PER_BYTE, -MAX_EVIDENCE),
                dtype=float,
            ),
            n_segments,
        )


class _Mixture:
    """Batched mixture model inference. Arrays have one row per language and one column per segment or document."""

    def __init__(self, likelihoods: np.ndarray, n_segments: np.ndarray):
        self.likelihoods = likelihoods
        self.segments = n_segments
        self.starts = lengths_to_offsets(n_segments)[:-1]

    def best_shares(self, max_languages: int, penalty: float) -> np.ndarray:
        """Rank languages by share in the full mixture and refit the top k, choosing k by penalised log-likelihood."""
        all_languages = np.ones((len(self.likelihoods), len(self.segments)), bool)
        ranks = np.argsort(
            np.argsort(-self._fit(all_languages, EM_STEPS)[0], axis=0, kind="stable"),
            axis=0,
        )
        best_shares, best_score = self._fit(ranks == 0, steps=0)
        for k in range(2, min(max_languages, len(ranks)) + 1):
            shares, log_likelihood = self._fit(ranks < k, EM_STEPS)
            score = log_likelihood - (k - 1) * (penalty + np.log(self.segments) / 2)
            best_shares = np.where(score > best_score, shares, best_shares)
            best_score = np.maximum(score, best_score)
        return best_shares

    def confidence(self, shares: np.ndarray) -> np.ndarray:
        monolingual_logp = np.add.reduceat(
            np.log(self.likelihoods), self.starts, axis=1
        )
        top_logp = np.take_along_axis(
            monolingual_logp, shares.argmax(axis=0)[None], axis=0
        )
        odds_against = np.exp(
            np.minimum(monolingual_logp - top_logp, MAX_EVIDENCE)
        ).sum(axis=0, where=shares == 0)
        return np.minimum(shares.max(axis=0), 1) / (1 + odds_against)

    def _fit(
        self, language_mask: np.ndarray, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in ``language_mask`` and return their shares and the log-likelihood."""
        shares = language_mask / language_mask.sum(axis=0)
        for _ in range(steps):
            responsibilities = self._joint(shares)
            responsibilities *= 1 / responsibilities.sum(axis=0)
            shares = (
                np.add.reduceat(responsibilities, self.starts, axis=1) / self.segments
            )
        return shares, np.add.reduceat(
            np.log(self._joint(shares).sum(axis=0)), self.starts
        )

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.segments, axis=1) * self.likelihoods


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bigram and 4-gram slots at each byte position, and the text offsets.

    Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), "   ", "")
    )
    is_letter = (data >= 128) | (data >= ord("a")) & (data <= ord("z"))
    is_padding = np.zeros(len(data), bool)
    is_padding[offsets[1:, None] - [1, 2, 3]] = True
    keep_mask = is_letter | np.roll(is_letter, 1) | is_padding
    keep_mask[offsets[:-1]] = True

    quads = byte_ngrams(
        np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], "<u4"
    )[~is_padding[keep_mask]]
    # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
    quad_slots = (quads * np.uint32(0x9E3779B1) >> 32 - QUAD_BITS) + PAIR_SLOTS
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32) - 3
    return (
        (quads & 0xFFFF).astype(np.intp),
        quad_slots.astype(np.intp),
        lengths_to_offsets(lengths),
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = {}
    for batch in batches:
        batch = batch.filter(_has_letter(batch["text"]))
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language.setdefault(language, np.zeros(SLOTS, np.int64))
            for chunk in chunk_texts(texts):
                for slots in _ngram_slots(texts[chunk])[:2]:
                    counts += np.bincount(slots, minlength=SLOTS)
    for language, counts in counts_by_language.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(slots)), "slot": slots, "n": counts[slots]}
        )


def _estimate_log_probs(counts: pa.Table) -> np.ndarray:
    slot_counts = np.bincount(counts["slot"].to_numpy(), counts["n"].to_numpy(), SLOTS)
    probs_by_order = [
        (1 - SMOOTHING) * n / n.sum() + SMOOTHING / len(n)
        for n in np.split(slot_counts, [PAIR_SLOTS])
    ]
    return np.log(np.concatenate(probs_by_order))
