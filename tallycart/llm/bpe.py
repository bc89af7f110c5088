"""Byte-level BPE tokenizer that uses backtracking instead of replaying merges.

Applying a vocabulary's merges to a byte string yields the unique token sequence in which every adjacent pair is
*compatible*: encoding the pair on its own returns the same two tokens. An Aho-Corasick automaton finds the longest
token at each position, and the encoder backtracks to shorter ones until adjacent tokens are compatible. Failed
positions are never retried, so encoding time is linear in the text length.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallycart.llm.documents import utf8_texts, with_batch_columns

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCAB_SIZE = 1_000_000

# Letters and digits added after Unicode 16. tiktoken treats them as unassigned, so they split as symbols.
_NEWER_UNICODE_RANGES = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
# The first character class rejects common alphabets cheaply, before the full range check.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<=[{_NEWER_UNICODE_RANGES}])")
_NONCHARACTER = "\uffff"

_PIECE_CACHE_SIZE = 500_000
_MAX_CACHED_PIECE_LENGTH = 32
_PAIR_CACHE_SIZE = 1 << 18


class Encoder:
    """BPE encoder with a vocabulary's automaton and caches. The automaton needs ``str``, so bytes map to Latin-1."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pieces: dict[str, bytes] = {}
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        # The merge pair that produces each token, resolved in rank order. Some tokens are unreachable by merging.
        self._halves: dict[str, tuple[str, str]] = {}
        self._automaton = ahocorasick.Automaton()
        for token in sorted(
            self._ranks, key=lambda token: (len(token) > 1, self._ranks[token])
        ):
            if len(token) == 1 or self._find_halves(token):
                self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._halves
        }

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``, encoding each match of the split pattern independently."""
        lookup = self._pieces.get
        return np.frombuffer(
            b"".join(
                [lookup(piece) or self._learn(piece) for piece in self._split(text)]
            ),
            np.int32,
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def _learn(self, piece: str) -> bytes:
        latin1_piece = piece.encode().decode("latin-1")
        tokens = (
            [latin1_piece]
            if latin1_piece in self._ranks
            else self._tokens(latin1_piece)
        )
        packed_ids = array("i", map(self._ranks.get, tokens)).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            if len(self._pieces) >= _PIECE_CACHE_SIZE:
                self._pieces.clear()
            self._pieces[piece] = packed_ids
        return packed_ids

    def _tokens(self, latin1_piece: str) -> list[str]:
        # Matches are ordered by end position, so the last one written for each start position is the longest.
        longest_match = [""] * (len(latin1_piece) + 1)
        for end, token in self._automaton.iter(latin1_piece):
            longest_match[end + 1 - len(token)] = token

        tokens: list[str] = []
        failed_positions = set()
        position, token = 0, longest_match[0]
        while token:
            end = position + len(token)
            if end not in failed_positions and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                position, token = end, longest_match[end]
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                failed_positions.add(position)
                token = tokens.pop()
                position -= len(token)
        return tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges in reverse."""
        ranks, merge_pairs = self._ranks, self._halves
        rank_limit = float("inf")
        while True:
            if (
                merge_pairs.get(left + right) == (left, right)
                and ranks[left + right] < rank_limit
            ):
                return False
            if len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right]):
                rank_limit = ranks[left]
                left = merge_pairs[left][1]
            elif len(right) > 1:
                # Merges of equal rank apply left to right, so one across the boundary also wins a tie.
                rank_limit = ranks[right] + 1
                right = merge_pairs[right][0]
            else:
                return True

    def _find_halves(self, token: str) -> bool:
        for split_index in range(1, len(token)):
            left = token[:split_index]
            right = token[split_index:]
            if (
                left in self._automaton
                and right in self._automaton
                and self._stay_apart(left, right)
            ):
                self._halves[token] = left, right
                return True
        return False

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            token[:end]
            for end in range(len(token) - 1, 0, -1)
            if token[:end] in self._automaton
        )


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to ranks, which serve as both ids and merge order: a token ranks after its merge pair."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or len(self.ranks) > MAX_VOCAB_SIZE
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and at most {MAX_VOCAB_SIZE} in all."
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one base64 token and its rank per line. Executors do not need the file."""
        lines = filter(None, Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            },
            pattern,
        )

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.pattern)

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder for this vocabulary, built lazily once per process."""
        return Encoder(self.ranks, self.pattern)

    @cached_property
    def _table(self) -> pa.RecordBatch:
        ids = pa.array(self.ranks.values(), pa.int64())
        return pa.record_batch(
            {"id": ids, "bytes": pa.array(self.ranks.keys(), pa.binary())}
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes; null if the list is null or contains a null or unknown id."""
        indices = pc.index_in(id_lists.values.cast(pa.int64()), self._table["id"])
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(
                id_lists.offsets, self._table["bytes"].take(indices)
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each full text and, if ``round_trip`` is set, the ``decoded`` bytes.

    Null text yields no tokens. Special tokens are not recognized and are encoded as ordinary text. Invalid UTF-8
    is replaced with U+FFFD. Rows are encoded independently, and existing columns with these names are replaced.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoder = vocab_bc.value.encoder
        ids = [
            encoder.encode(text.decode(errors="replace")) for text in utf8_texts(texts)
        ]
        id_lists = pa.array(ids, pa.list_(pa.int32()))
        return [id_lists, vocab_bc.value.decode(id_lists)] if round_trip else [id_lists]

    return with_batch_columns(
        docs,
        "token_ids array<int>" + (", decoded binary" if round_trip else ""),
        encode_batch,
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``token_ids``; null for a null list or any null or unknown id."""
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_batch_columns(
        df,
        "decoded binary",
        lambda ids: [vocab_bc.value.decode(ids)],
        source="token_ids",
    )
