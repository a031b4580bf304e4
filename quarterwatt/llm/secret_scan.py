"""Detect and redact credentials using known patterns and a characters-per-token heuristic.

A BPE tokenizer encodes natural text with long tokens but needs almost one token per character for random strings.
Digests and identifiers can look just as random, so they are first excluded by format.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from quarterwatt.llm import documents

# Maps each known kind of secret to (regex, minimum secret length). The last capture group is the secret value.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Allowlist of formats that look random but are not secrets.
KNOWN_DIGEST = re.compile(
    r"""(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})  # MD5 and SHA
      | [0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}  # UUID
      | sha(?:1|256|384|512)-[a-z0-9+/]+=*  # subresource integrity
      | (?-i:Qm[1-9A-HJ-NP-Za-km-z]{44})  # IPFS content id
      | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})  # ULID
    """,
    re.VERBOSE | re.IGNORECASE,
)
# One component of an identifier or path: a single-case word or camel-case words, with an optional number or version.
NAME_PART = re.compile(
    r"\d*+(?:[A-Z]++|[a-z]*+(?:\d{0,4}+[A-Z]{1,5}+[a-z]{2,}+)*+(?:[A-Z][a-z]|[A-Z]{0,4}))\d*+"
)

# The pre-tokenization regex used to train the BPE vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so long strings are tokenized in slices of this many characters.
SLICE_LENGTH = 1024

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)
SCAN_RESULT_SCHEMA = "struct<secrets: array<struct<kind: string, start: long, end: long, value_start: long>>, redacted: string>"


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.8,
    placeholder: str | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end`` (code points, end exclusive).

    The ``assign`` (a key such as password and its value), ``access`` and ``hex`` kinds are regex matches, leftmost
    and non-overlapping within each kind. A finding spans the full match. The secret itself begins at
    ``value_start``, which differs from ``start`` only for assignments. The ``random`` kind covers other runs of at
    least ``min_length`` base64 characters that are not known digests or identifiers and average at most
    ``max_chars_per_token`` with the tiktoken vocabulary. Findings are sorted by start, then by kind as listed here.

    Each row is scanned in full and independently, so duplicates are preserved and empty input gives empty output.
    Null or empty text has no findings. If ``placeholder`` is set, secrets are redacted in the same pass; see
    ``redact_secrets``.
    """
    lines = (
        Path(vocabulary_path or documents.get_tokenizer_path("byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }

    @arrow_udf(SCAN_RESULT_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            findings = _scan(texts, tokenizer, min_length, max_chars_per_token)
            # Send only modified texts back to the JVM.
            redacted = [
                (
                    _redact_spans(texts[row_idx].as_py(), spans, placeholder)
                    if spans and placeholder is not None
                    else None
                )
                for row_idx, spans in enumerate(findings)
            ]
            columns = [
                pa.array(findings, pa.list_(SPAN_TYPE)),
                pa.array(redacted, pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, ["secrets", "redacted"])

    result = scan(documents.text())
    return docs.withColumns(
        {"secrets": result["secrets"], "text": coalesce(result["redacted"], "text")}
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", **options
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, forwarding ``options`` to ``find_secrets``.

    Assignments keep their key, and overlapping or adjacent secrets are merged into one placeholder. Offsets in
    ``secrets`` refer to the original text. Text with no findings, including null text, is unchanged.
    """
    return find_secrets(docs, placeholder=placeholder, **options)


def _redact_spans(text: str, spans: list[tuple], placeholder: str) -> str:
    unredacted_parts, cursor = [], 0
    for start, end in sorted((value_start, end) for _, _, end, value_start in spans):
        if start > cursor or not unredacted_parts:
            unredacted_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*unredacted_parts, text[cursor:]])


def _scan(
    texts: pa.Array,
    tokenizer: tiktoken.Encoding,
    min_length: int,
    max_chars_per_token: float,
) -> list[list]:
    findings = [[] for _ in range(len(texts))]
    matched_spans = set()
    for kind, (pattern, min_secret_length) in PATTERNS.items():
        for row_idx, match in _iter_matches(texts, pattern):
            start, end = match.span(match.lastindex)
            if end - start >= min_secret_length:
                findings[row_idx].append((kind, *match.span(), start))
                matched_spans.add((row_idx, start, end))
    for row_idx, match in _iter_matches(
        texts, rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
    ):
        is_candidate = (
            row_idx,
            *match.span(),
        ) not in matched_spans and not _is_false_positive(match[0])
        if (
            is_candidate
            and _chars_per_token(match[0], tokenizer) <= max_chars_per_token
        ):
            findings[row_idx].append(("random", *match.span(), match.start()))
    return [sorted(spans, key=lambda span: span[1]) for spans in findings]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    # Prefilter with Arrow's regex engine, which rules out most texts much faster than Python's.
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        for match in re.finditer(pattern, texts[row_idx].as_py(), re.ASCII):
            yield row_idx, match


def _is_false_positive(candidate: str) -> bool:
    """Return whether ``candidate`` is a digest, or an identifier or path made of words, numbers and digests."""

    def is_identifier(segment: str) -> bool:
        return all(
            NAME_PART.fullmatch(part) or KNOWN_DIGEST.fullmatch(part)
            for part in re.split("[_+=-]", segment)
        )

    segments = candidate.split("/")
    return bool(KNOWN_DIGEST.fullmatch(candidate)) or all(
        KNOWN_DIGEST.fullmatch(s) or is_identifier(s) for s in segments
    )


def _chars_per_token(candidate: str, tokenizer: tiktoken.Encoding) -> float:
    slices = (
        candidate[start : start + SLICE_LENGTH]
        for start in range(0, len(candidate), SLICE_LENGTH)
    )
    return len(candidate) / sum(len(tokenizer.encode_ordinary(part)) for part in slices)
