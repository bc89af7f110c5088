"""PII detection and masking with validated patterns and a skip-chain conditional random field (CRF).

The CRF labels all mentions in a document jointly. Once a name follows a title, a string is described as a password,
or a number passes validation, its other mentions are also detected, even if they lack that context or use a
different format.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.llm.documents import (
    bounded_sample,
    text_or_empty,
    unique_column_name,
    utf8_texts,
    with_batch_columns,
)
from tallycart.llm.pii_examples import generate_weak_labels
from tallycart.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from tallycart.llm.pii_tokens import Token, candidate_tokens, build_token_graph
from tallycart.llm.skip_chain import SkipChainCrf

PII_KINDS = (*PATTERN_KINDS, "name", "secret")

_OTHER_LABEL = len(PII_KINDS)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def fit_annotated(examples: Sequence[tuple[str, Sequence[Span]]]) -> SkipChainCrf:
    """Fit the CRF on texts annotated with all their PII spans."""
    documents = [candidate_tokens(text, pattern_spans(text)) for text, _ in examples]
    labels = []
    for tokens, (text, spans) in zip(documents, examples, strict=True):
        char_labels = np.full(len(text), _OTHER_LABEL, np.int8)
        for kind, start, end in spans:
            char_labels[start:end] = PII_KINDS.index(kind)
        labels += [char_labels[token.start] for token in tokens]
    return SkipChainCrf.fit(
        build_token_graph(documents), np.array(labels, np.int64), _OTHER_LABEL + 1
    )


def train_personal_data(
    docs: DataFrame, max_texts: int = 300, max_bytes: int = 2 << 20, seed: int = 42
) -> SkipChainCrf:
    """Fit the CRF with weak labels on a hash sample of whole texts, capped at ``max_texts`` and ``max_bytes``."""
    sample = bounded_sample(
        docs.select(text_or_empty().alias("text")),
        F.octet_length("text"),
        max_texts,
        max_bytes,
    )
    return fit_annotated(
        generate_weak_labels(_decode_texts(sample["text"]), max_texts, seed)
    )


def detect_spans(
    texts: Sequence[str], model: SkipChainCrf
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the pattern matches and all detected spans per text, both ordered by ``PII_KINDS`` and then by start."""
    pattern_matches = [pattern_spans(text) for text in texts]
    documents = list(map(candidate_tokens, texts, pattern_matches))
    labels = iter(model.beliefs(build_token_graph(documents)).argmax(axis=1).tolist())
    predicted_spans = [
        _extract_predicted_spans(tokens, list(islice(labels, len(tokens))))
        for tokens in documents
    ]
    all_spans = [
        sorted(
            matches + predictions,
            key=lambda span: (PII_KINDS.index(span.kind), span.start),
        )
        for matches, predictions in zip(pattern_matches, predicted_spans, strict=True)
    ]
    return pattern_matches, all_spans


def find_personal_data(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Add or replace ``pattern_spans`` (pattern matches) and ``spans`` (pattern matches plus model predictions).

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Each row is scanned independently
    and without truncation. Null and empty texts have no spans.
    """
    return with_batch_columns(
        docs,
        f"pattern_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}",
        lambda texts: detect_spans(_decode_texts(texts), model),
    )


def mask_personal_data(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans are merged.

    All rows and columns are preserved. Null texts and texts without PII are unchanged.
    """

    def mask_batch(texts: pa.Array) -> list[list[str | None]]:
        decoded = _decode_texts(texts)
        return [list(map(_mask_spans, decoded, detect_spans(decoded, model)[1]))]

    masked_col = unique_column_name(docs, "masked")
    return (
        with_batch_columns(docs, f"{masked_col} string", mask_batch)
        .withColumn("text", F.coalesce(masked_col, "text"))
        .drop(masked_col)
    )


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [text.decode(errors="replace") for text in utf8_texts(texts)]


def _extract_predicted_spans(
    tokens: Sequence[Token], labels: Sequence[int]
) -> list[Span]:
    """Return spans for tokens labelled as PII that no pattern matched, merging adjacent name tokens."""
    spans: list[Span] = []
    for token, label in zip(tokens, labels, strict=True):
        if label != _OTHER_LABEL and set(token.features).isdisjoint(PATTERN_KINDS):
            continues_name = (
                spans
                and spans[-1].kind == PII_KINDS[label] == "name"
                and spans[-1].end + 1 == token.start
            )
            spans.append(
                Span(
                    PII_KINDS[label],
                    spans.pop().start if continues_name else token.start,
                    token.end,
                )
            )
    return spans


def _mask_spans(text: str, spans: Sequence[Span]) -> str | None:
    """Return the masked text, or None if there is nothing to mask."""
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]]) if spans else None
