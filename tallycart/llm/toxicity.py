"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a document is
compressed with both, and its *gain* is the number of bytes saved by the toxic dictionary. Gains are compared
with thresholds that few non-toxic windows exceed, and logistic regression converts the result into a score.

A small fraction of words can make a text toxic, so two steps reduce noise from the rest. Text is encoded as
fixed-width hash codes of words and stems, which prevents accidental matches between parts of words. Each
dictionary is also trained only on the words that distinguish its class from the other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.llm.documents import (
    bounded_sample,
    text_or_empty,
    utf8_texts,
    with_batch_columns,
)
from tallycart.runtime import materialize

WINDOW_WORDS = 32
# Target false positive rates: the fraction of non-toxic windows whose gain exceeds each calibrated threshold.
FALSE_ALARM_RATES = (0.2, 0.02, 0.002, 0.0002)

_STEM_BYTES = 6
_CODE_BYTES = 8
_WINDOW_BYTES = WINDOW_WORDS * 2 * _CODE_BYTES
# zstandard stores a block uncompressed unless compression saves space. Zero padding ensures that it does.
_PADDING = bytes(64)
_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_OTHER_SEPARATORS = regex.compile(r"[^\x00-\x7f\w]")

_DICTIONARY_BYTES = 1 << 16
_FOLDS = 4
# Minimum between-class frequency ratio and log-likelihood ratio for a code to count as discriminative.
_MIN_ENRICHMENT = 16.0
_MIN_EVIDENCE = 5.0
_CODES_PER_EXAMPLE = 4
_RIDGE = 0.1


def encode_words(text: bytes) -> np.ndarray:
    """Encode each word as two 64-bit hash codes (stem and full word), ignoring case and punctuation."""
    normalized = _OTHER_SEPARATORS.sub(" ", text.decode(errors="replace").lower())
    words = normalized.encode().translate(_ASCII_SEPARATORS).split()
    codes = np.empty((len(words), 2), np.uint64)
    codes[:, 0] = [xxhash.xxh64_intdigest(word[:_STEM_BYTES]) for word in words]
    codes[:, 1] = [xxhash.xxh3_64_intdigest(word) for word in words]
    return codes.ravel()


@dataclass(frozen=True)
class Dictionaries:
    """The zstandard dictionaries for the toxic and non-toxic classes."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def train(
        cls, toxic: Sequence[np.ndarray], non_toxic: Sequence[np.ndarray]
    ) -> Dictionaries:
        """Train both dictionaries on encoded texts."""
        toxic, non_toxic = (
            [np.unique(codes) for codes in texts] for texts in (toxic, non_toxic)
        )
        return cls(
            _train_dictionary(toxic, non_toxic), _train_dictionary(non_toxic, toxic)
        )

    def gains(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes saved by the toxic dictionary in each window of each encoded text."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_non_toxic = _build_compressor(self.ordinary).compress
        return [
            np.array(
                [
                    len(compress_non_toxic(window)) - len(compress_toxic(window))
                    for window in _split_windows(codes)
                ]
            )
            for codes in texts
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, gain thresholds and logistic regression weights (at most about 128 kB in total)."""

    dictionaries: Dictionaries
    thresholds: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        gains = self.dictionaries.gains([encode_words(text) for text in texts])
        return _sigmoid(_build_features(gains, self.thresholds) @ self.weights)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Train a model on ``docs`` joined to ``labels`` on ``doc_id``, using rows where ``toxic`` is 0 or 1.

    Each class contributes a hash sample of distinct, untruncated texts, capped by ``max_examples`` and ``max_bytes``.
    Other label values are ignored, and a document with both labels counts in both classes. Thresholds and weights
    are fitted on out-of-fold gains. Without toxic examples, all scores are below 0.5.
    """

    def sample_ids(label: int) -> DataFrame:
        ids = labels.filter(F.col("toxic") == label).select("doc_id").distinct()
        matched_ids = ids.join(docs.select("doc_id").distinct(), "doc_id")
        return (
            matched_ids.orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
            .withColumn("toxic", F.lit(label))
        )

    # Sample IDs first to bound the broadcast size. The broadcast join avoids shuffling the text.
    examples = materialize(
        docs.select("doc_id", "text").join(
            F.broadcast(sample_ids(1).union(sample_ids(0))), "doc_id"
        )
    )

    def sample_encoded_texts(label: int) -> list[np.ndarray]:
        texts = examples.filter(F.col("toxic") == label).select(
            text_or_empty().alias("text")
        )
        sampled = bounded_sample(texts, F.octet_length("text"), max_examples, max_bytes)
        return [encode_words(text) for text in utf8_texts(sampled["text"])]

    return _fit_model(sample_encoded_texts(1), sample_encoded_texts(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if the score is at least 0.5) columns.

    Each row is scored independently on its full text. Null text is treated as empty text, which has no windows.
    """
    scored = with_batch_columns(
        docs, "score double", lambda texts: [model.scores(utf8_texts(texts))]
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _fit_model(
    toxic: Sequence[np.ndarray], non_toxic: Sequence[np.ndarray]
) -> ToxicityModel:
    toxic_gains, non_toxic_gains = [], []
    for fold in range(_FOLDS):
        train_sets = (
            [codes for i, codes in enumerate(texts) if i % _FOLDS != fold]
            for texts in (toxic, non_toxic)
        )
        dictionaries = Dictionaries.train(*train_sets)
        toxic_gains += dictionaries.gains(toxic[fold::_FOLDS])
        non_toxic_gains += dictionaries.gains(non_toxic[fold::_FOLDS])

    quantiles = 1 - np.array(FALSE_ALARM_RATES)
    thresholds = np.quantile(
        np.concatenate([[0], *non_toxic_gains]), quantiles, method="higher"
    ).clip(min=0)
    # Add an empty text as a negative example so that text with no signal is classified as non-toxic.
    features = _build_features(
        [*toxic_gains, *non_toxic_gains, np.empty(0)], thresholds
    )
    labels = np.arange(len(features)) < len(toxic_gains)
    return ToxicityModel(
        Dictionaries.train(toxic, non_toxic),
        thresholds,
        _fit_logistic_regression(features, labels),
    )


def _split_windows(codes: np.ndarray) -> list[bytes]:
    stream = codes.tobytes()
    return [
        stream[start : start + _WINDOW_BYTES] + _PADDING
        for start in range(0, len(stream), _WINDOW_BYTES)
    ]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with a raw-content dictionary, since entropy tables would skew sizes by a byte or two."""
    raw_dictionary = zstandard.ZstdCompressionDict(
        _PADDING + dictionary + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=3,
        min_match=6,
    )
    return zstandard.ZstdCompressor(
        dict_data=raw_dictionary, compression_params=parameters
    )


def _train_dictionary(
    target_texts: Sequence[np.ndarray], other_texts: Sequence[np.ndarray]
) -> bytes:
    vocabulary = _select_discriminative_codes(target_texts, other_texts)
    samples = [
        filtered.tobytes()
        for codes in target_texts
        if len(filtered := codes[np.isin(codes, vocabulary, assume_unique=True)])
    ]
    size = min(_DICTIONARY_BYTES, 1024 + 8 * vocabulary.nbytes)
    try:
        return zstandard.train_dictionary(
            size, samples, k=16, d=_CODE_BYTES, steps=1, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. In that case the vocabulary is small enough to use directly.
        return vocabulary.tobytes()[:size]


def _select_discriminative_codes(
    target_texts: Sequence[np.ndarray], other_texts: Sequence[np.ndarray]
) -> np.ndarray:
    """Select codes that are much more frequent in ``target_texts`` than in ``other_texts``.

    Selection is greedy by log-likelihood ratio, and each code must occur in at least two texts not yet fully
    covered by higher-ranked codes. This excludes the many rare words shared by a group of near-duplicates.
    """
    target_codes, other_codes = (
        np.concatenate([np.empty(0, np.uint64), *texts])
        for texts in (target_texts, other_texts)
    )
    order = np.argsort(target_codes)
    text_indices = np.repeat(
        np.arange(len(target_texts), dtype=np.int32),
        [len(codes) for codes in target_texts],
    )[order]
    codes, starts, target_counts = np.unique(
        target_codes[order], return_index=True, return_counts=True
    )
    other_codes.sort()
    other_counts = np.searchsorted(other_codes, codes, "right") - np.searchsorted(
        other_codes, codes, "left"
    )

    expected = (len(target_codes) + 1) / (len(target_codes) + len(other_codes) + 2)
    observed = target_counts / (target_counts + other_counts)
    llr = target_counts * np.log(observed / expected) + other_counts * np.log(
        np.maximum(1 - observed, 1e-12) / (1 - expected)
    )
    is_enriched = (
        target_counts * (1 - expected) >= _MIN_ENRICHMENT * other_counts * expected
    )
    candidates = np.flatnonzero(is_enriched & (llr >= _MIN_EVIDENCE))

    coverage = np.zeros(len(target_texts), np.int64)
    selected = []
    for candidate in candidates[np.argsort(-llr[candidates], kind="stable")]:
        texts = text_indices[
            starts[candidate] : starts[candidate] + target_counts[candidate]
        ]
        if np.count_nonzero(coverage[texts] < _CODES_PER_EXAMPLE) >= 2:
            coverage[texts] += 1
            selected.append(candidate)
    return codes[selected]


def _build_features(gains: Sequence[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Build one row per text: an intercept, then sqrt(fraction) and log1p(count) of windows above each threshold."""
    counts_above = np.array(
        [(text_gains[:, None] > thresholds).sum(axis=0) for text_gains in gains]
    ).reshape(-1, len(thresholds))
    window_counts = np.array([len(text_gains) for text_gains in gains])[:, None]
    return np.hstack(
        [
            np.ones_like(window_counts),
            np.sqrt(counts_above / (window_counts + 1)),
            np.log1p(counts_above),
        ]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        scores = _sigmoid(features @ weights)
        hessian = (features.T * (scores * (1 - scores))) @ features + _RIDGE * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (scores - labels) + _RIDGE * weights
        )
    return weights
