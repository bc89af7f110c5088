"""Deduplicate passages across documents using sharded Aho-Corasick automata.

Documents are hash-partitioned into small shards. Later stages operate on shards rather than individual occurrences,
so even a passage found in a third of all documents produces only one row per shard.

1. Each sliding window of words gets an *anchor* (minimizer): its half-window with the lowest hash. Identical windows
   have the same anchor and adjacent windows usually share one, so counting anchors prunes most text cheaply.
2. Segments (``stretches``, runs of windows that share an anchor) with a repeated anchor are shuffled by anchor, and
   their windows are compared exactly. This verifies the duplicate passages and finds the first document of each.
3. Each shard compiles its verified passages into automata and scans all its documents with them to locate every
   occurrence.

The 64-bit hashes are only used to group candidates. Collisions affect performance but not correctness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, compress, groupby, islice, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallycart.llm.documents import (
    row_key,
    text_or_empty,
    unique_column_name,
    utf8_texts,
)
from tallycart.runtime import ship_library, materialize_to_parquet

WINDOW_WORDS = 13

_ANCHOR_SCHEMA = pa.schema(
    {"shard": pa.int32(), "anchor": pa.int64(), "stretches": pa.int32()}
)
# A segment stores its word offset within its shard, so verified passages can be shuffled back without their text.
_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "words": pa.binary(),
        "shard": pa.int32(),
        "start": pa.int32(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "single": pa.bool_(),
    }
)
_PASSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "first_id": pa.int64(),
        "single": pa.bool_(),
    }
)
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_SCHEMA = pa.schema(
    {
        "kept_text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _RANGES_TYPE,
    }
)

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_BYTES = 64
# Limits on automaton depth, in bytes per word and words per passage. Longer words are replaced by their SHA-256.
_MAX_WORD_BYTES = 128
_MAX_PASSAGE_LENGTH = 128
# An automaton uses about 80 bytes of memory per character.
_MAX_AUTOMATON_CHARS = 1_200_000
_ROWS_PER_BATCH = 10_000


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = 2 << 20,
    crowd: int = 50_000,
) -> DataFrame:
    """Remove every sequence of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Adds or replaces ``kept_text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed`` and
    ``removed`` (end-exclusive word ranges). Matching uses the original text, not the text left after removal.
    Null text is treated as empty. Rows with the same id are not deduplicated against each other; null ids sort last.

    ``crowd`` is the skew threshold: if an anchor has more segments than this, each of its windows is partitioned by
    its own hash. If duplicate (id, text) rows would overflow a shard, only distinct rows are processed and the
    results are joined back.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    ship_library(docs.sparkSession)
    docs = docs.drop(*_RESULT_SCHEMA.names)
    row_bytes = F.octet_length(text_or_empty()) + _ROW_BYTES
    sizes = docs.groupBy(row_key()).agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("one_row")
    )
    total_bytes, max_dup_bytes = sizes.selectExpr(
        "zeroifnull(sum(bytes))", "zeroifnull(max(bytes - one_row))"
    ).first()
    shard_count = total_bytes // shard_bytes + 1
    if max_dup_bytes <= shard_bytes:
        return _cut_in_shards(docs, shard_count, window_words, crowd)

    join_key = unique_column_name(docs, "identity")
    deduped = _cut_in_shards(
        docs.select("doc_id", "text").distinct(), shard_count, window_words, crowd
    )
    results = materialize_to_parquet(
        deduped.select(row_key().alias(join_key), *_RESULT_SCHEMA.names)
    )
    return (
        docs.withColumn(join_key, row_key())
        .join(results, join_key, "left")
        .drop(join_key)
    )


def _cut_in_shards(
    docs: DataFrame, shard_count: int, window_words: int, crowd: int
) -> DataFrame:
    shard_col = unique_column_name(docs, "shard")
    shard_id = F.pmod(F.xxhash64(row_key()), shard_count).cast("int")
    # All three stages reuse the same shuffle.
    shards = docs.withColumn(shard_col, shard_id).groupBy(shard_col)

    anchors = shards.applyInArrow(
        lambda key, rows: _Shard(rows, window_words).anchor_counts(key[0].as_py()),
        from_arrow_schema(_ANCHOR_SCHEMA),
    )
    anchor_totals = anchors.withColumn(
        "total", F.sum("stretches").over(Window.partitionBy("anchor"))
    )
    repeated = anchor_totals.where("total > 1").select(
        "shard", "anchor", (F.col("total") > crowd).alias("crowded")
    )

    segments = shards.cogroup(repeated.groupBy("shard")).applyInArrow(
        lambda key, rows, candidates: _Shard(rows, window_words).stretches_of(
            candidates, key[0].as_py()
        ),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    by_anchor = segments.repartition("anchor").sortWithinPartitions(
        "anchor", "first_id"
    )
    passages = by_anchor.mapInArrow(
        lambda batches: _verify_candidates(batches, window_words),
        from_arrow_schema(_PASSAGE_SCHEMA),
    )

    return shards.cogroup(passages.groupBy("shard")).applyInArrow(
        lambda rows, verified: _Shard(
            rows.drop_columns(shard_col), window_words
        ).without(verified),
        StructType(docs.schema.fields + from_arrow_schema(_RESULT_SCHEMA).fields),
    )


class _Shard:
    """A shard's tokenized documents, sorted by id and concatenated with a single space before and after each word."""

    def __init__(self, rows: pa.Table, window_words: int) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.rows, self.width = rows, window_words
        self.texts = [text.split() for text in utf8_texts(rows["text"])]
        self.words = list(chain.from_iterable(self.texts))
        if max(map(len, self.words), default=0) > _MAX_WORD_BYTES:
            self.words = list(map(_hash_if_long, self.words))
        self.stream = b" ".join([b"", *self.words, b""])
        self.spaces = np.flatnonzero(np.frombuffer(self.stream, np.uint8) == ord(" "))
        self.row_of = np.repeat(
            np.arange(len(rows)), [len(text) for text in self.texts]
        )
        self.ids = (
            rows["doc_id"].cast(pa.int64()).fill_null(_NULL_ID_SENTINEL).to_numpy()
        )

    def anchor_counts(self, shard: int) -> pa.Table:
        anchors, counts = np.unique(self._stretches()[0], return_counts=True)
        return pa.table(
            [np.full(len(anchors), shard), anchors, counts], schema=_ANCHOR_SCHEMA
        )

    def stretches_of(self, candidates: pa.Table, shard: int) -> pa.Table:
        """Return distinct segments for the candidate anchors, with first id, last id and a single-occurrence flag."""
        anchors, starts, ends = self._stretches()
        skewed_anchors = set(
            candidates["anchor"].filter(candidates["crowded"]).to_pylist()
        )
        occurrences = np.column_stack(
            [anchors, starts, ends, self.ids[self.row_of[starts]]]
        )

        segments: dict[bytes, list] = {}
        for anchor, start, end, doc_id in occurrences[
            np.isin(anchors, candidates["anchor"].to_numpy())
        ].tolist():
            is_skewed = anchor in skewed_anchors
            for run_start, run_end in (
                pairwise(range(start, end + 1)) if is_skewed else [(start, end)]
            ):
                words = b" ".join(self.words[run_start : run_end + self.width - 1])
                if words in segments:
                    segments[words][-2:] = doc_id, False
                else:
                    partition_key = (
                        xxhash.xxh3_64_intdigest(words) >> 1 if is_skewed else anchor
                    )
                    segments[words] = [
                        partition_key,
                        words,
                        shard,
                        run_start,
                        doc_id,
                        doc_id,
                        True,
                    ]
        return _table(segments.values(), _SEGMENT_SCHEMA)

    def without(self, passages: pa.Table) -> pa.Table:
        """Remove duplicates of the verified passages and return the rows with the result columns appended."""
        coverage_deltas = np.zeros(len(self.words) + 1, np.int64)
        shard_text = self.stream.decode("latin-1")
        for automaton in _build_automata(self._spelled_out(passages, shard_text)):
            matches = [
                (end_offset, *passage)
                for end_offset, passage in automaton.iter(shard_text)
            ]
            end_offsets, lengths, first_ids = (
                np.array(matches, np.int64).reshape(-1, 3).T
            )
            ends = np.searchsorted(self.spaces, end_offsets)
            row_indices = self.row_of[ends - lengths]
            is_duplicate = (row_indices == self.row_of[ends - 1]) & (
                self.ids[row_indices] > first_ids
            )
            np.add.at(coverage_deltas, (ends - lengths)[is_duplicate], 1)
            np.add.at(coverage_deltas, ends[is_duplicate], -1)
        covered = np.split(
            coverage_deltas.cumsum() > 0, np.cumsum([len(text) for text in self.texts])
        )
        result = _table(map(_remove_covered_words, self.texts, covered), _RESULT_SCHEMA)
        return pa.table(
            [*self.rows.columns, *result.columns],
            names=[*self.rows.column_names, *_RESULT_SCHEMA.names],
        )

    def _spelled_out(
        self, passages: pa.Table, shard_text: str
    ) -> dict[str, tuple[int, int]]:
        """Map passage text to (word count, first id), merging overlapping passages that occur once in this shard."""
        merged: list[list] = []
        for _, start, end, first_id, is_unique in zip(
            *passages.sort_by("start").to_pydict().values(), strict=True
        ):
            can_merge = (
                merged
                and is_unique
                and merged[-1][1:] == [start + self.width - 1, first_id, True]
            )
            if can_merge and end - merged[-1][0] <= _MAX_PASSAGE_LENGTH:
                merged[-1][1] = end
            else:
                merged.append([start, end, first_id, is_unique])
        return {
            shard_text[self.spaces[start] : self.spaces[end] + 1]: (
                end - start,
                first_id,
            )
            for start, end, first_id, _ in merged
        }

    def _stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and exclusive end (as window offsets) of each run of windows sharing an anchor."""
        if len(self.words) < self.width:
            return (np.empty(0, np.int64),) * 3
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words)
        )
        ngram_size = max(1, self.width // 2)
        ngrams = _rolling_reduce(
            hashes, ngram_size, lambda acc, word: acc * _HASH_MULTIPLIER + word
        ).view(np.int64)
        anchors = _rolling_reduce(ngrams, self.width - ngram_size + 1, np.minimum)

        window_offsets = np.flatnonzero(
            self.row_of[: len(anchors)] == self.row_of[self.width - 1 :]
        )
        anchors = anchors[window_offsets]
        indices = np.arange(len(window_offsets))
        is_run_start = (np.diff(self.row_of[window_offsets], prepend=-1) != 0) | (
            np.diff(anchors, prepend=0) != 0
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs.
        is_run_start = (
            indices - np.maximum.accumulate(indices * is_run_start)
        ) % self.width == 0
        return (
            anchors[is_run_start],
            window_offsets[is_run_start],
            window_offsets[np.roll(is_run_start, -1)] + 1,
        )


def _rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values with ``combine``, left to right."""
    reduced = values[: len(values) - window_size + 1]
    for offset in range(1, window_size):
        reduced = combine(reduced, values[offset : offset + len(reduced)])
    return reduced


def _hash_if_long(word: bytes) -> bytes:
    return (
        word
        if len(word) <= _MAX_WORD_BYTES
        else b"\t" + hashlib.sha256(word).hexdigest().encode()
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    segments = chain.from_iterable(
        zip(*batch.to_pydict().values(), strict=True) for batch in batches
    )
    passages = chain.from_iterable(
        _find_repeated_passages(group, width)
        for _, group in groupby(segments, itemgetter(0))
    )
    while rows := list(islice(passages, _ROWS_PER_BATCH)):
        yield from _table(rows, _PASSAGE_SCHEMA).to_batches()


def _find_repeated_passages(stretches: Iterable[tuple], width: int) -> Iterator[tuple]:
    """Yield spans of one anchor's segments that occur in an earlier document. Input must be sorted by first id."""
    first_ids: dict[bytes, int] = {}
    spans_by_segment: dict[bytes, list[tuple[int, int, int]]] = {}
    for _, segment, shard, offset, first_id, last_id, is_unique in stretches:
        if segment not in spans_by_segment:
            words = segment.split(b" ")
            windows = [
                b" ".join(words[start : start + width])
                for start in range(len(words) - width + 1)
            ]
            spans_by_segment[segment], start = [], 0
            for earliest_id, run in groupby(
                [first_ids.setdefault(window, first_id) for window in windows]
            ):
                run_end = start + len(list(run))
                spans_by_segment[segment].append(
                    (start, run_end + width - 1, earliest_id)
                )
                start = run_end
        for start, end, earliest_id in spans_by_segment[segment]:
            if earliest_id < last_id:
                yield shard, offset + start, offset + end, earliest_id, is_unique


def _build_automata(passages: Mapping[str, tuple]) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that together match every passage."""
    chunk_ids = (
        np.cumsum([len(passage) for passage in passages]) // _MAX_AUTOMATON_CHARS
    )
    automaton = ahocorasick.Automaton()
    for _, chunk in groupby(
        zip(chunk_ids.tolist(), passages, strict=True), itemgetter(0)
    ):
        automaton.clear()
        for _, passage in chunk:
            automaton.add_word(passage, passages[passage])
        automaton.make_automaton()
        yield automaton


def _remove_covered_words(words: list[bytes], covered: np.ndarray) -> tuple:
    boundaries = (
        np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
        if covered.any()
        else []
    )
    kept_words = list(compress(words, (~covered).tolist())) if boundaries else words
    removed_ranges = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    return (
        b" ".join(kept_words).decode(errors="replace"),
        len(words),
        len(words) - len(kept_words),
        removed_ranges,
    )


def _table(rows: Iterable, schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True))
    return (
        pa.table([list(values) for values in columns], schema=schema)
        if columns
        else schema.empty_table()
    )
