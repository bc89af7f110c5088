"""Tokenisation, feature extraction and graph construction for the PII model.

Ordinary words are fixed to the label ``other``, which breaks the linear chain at those positions. Only candidate
PII tokens remain: addresses, numbers, long alphanumeric strings such as access keys, and capitalised words that are
introduced as a name somewhere in the same text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallycart.llm.pii_patterns import PATTERN_KINDS, Span, extract_digits
from tallycart.llm.skip_chain import Graph

# Context words that indicate what kind of number or key follows, in English, German, Spanish and French.
CUES = {
    "phone_cue": "phone tel telephone mobile fax call telefon handy teléfono móvil téléphone portable".split(),
    "card_cue": "card visa mastercard amex karte kreditkarte tarjeta carte".split(),
    "reference_cue": "order invoice ticket version isbn serial tracking rechnung pedido factura commande".split(),
    "secret_cue": "token secret password passwd key apikey bearer passwort schlüssel contraseña clave clé".split(),
    "checksum_cue": "commit revision checksum hash digest sha uuid prüfsumme".split(),
}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Sr Sra Señor Señora Mme Monsieur Madame".split()
INTRODUCTIONS = ("name is", "Name ist", "llamo", "m'appelle")

SHAPES = "address spelled_address handle capitalised short_number phone_like card_like number key_like".split()
FEATURES = (*SHAPES, *PATTERN_KINDS, *CUES, "introduced", "follows_introduced")

_MAX_CUE_DISTANCE = 24
_MATCH_SUFFIX_DIGITS = 7
_NAME = rf"(?!(?:{'|'.join(TITLES)})\b)[A-ZÀ-ÖØ-Þ][^\W\d_]+(?:-[^\W\d_]+)?\b"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?"
_CUE_WORDS = "|".join(f"(?P<{name}>{'|'.join(words)})" for name, words in CUES.items())
# Any non-letter counts as a word boundary, so cues also match inside identifiers such as ``api_key``.
_CUE = re.compile(rf"(?<![^\W\d_])(?:{_CUE_WORDS})(?![^\W\d_])", re.IGNORECASE)
# Hexadecimal and base64 strings of at least 20 characters.
_KEY = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}={0,2}")
_INTRODUCED_NAME = re.compile(
    rf"(?:{'|'.join([*TITLES, *INTRODUCTIONS])})\.? ({_NAME})(?: ({_NAME}))?"
)
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.+-])([\w.+-]+){_AT}[\w-]+(?:(?:\.|{_DOT})[\w-]+)+"
)
_NUMBER = re.compile(r"[+(0-9](?<![\w+(].)(?:[ ().-]{0,2}[0-9])+")
_WORD = re.compile(r"\w+(?:[.+-]\w+)*")


class Token(NamedTuple):
    """A candidate span and its features. Tokens with the same non-empty ``likeness`` key are linked by skip edges."""

    start: int
    end: int
    likeness: str
    features: tuple[str, ...]


def candidate_tokens(text: str, established: Sequence[Span]) -> list[Token]:
    """Return non-overlapping candidate tokens in text order, given the pattern matches in ``established``."""
    matched = [_pattern_token(text, span) for span in established]
    if "at]" in text or "at)" in text:
        matched += [
            Token(*match.span(), match[1].lower(), ("spelled_address",))
            for match in _OBFUSCATED_EMAIL.finditer(text)
        ]
    matched = _drop_overlapping_tokens([*matched, *_find_key_tokens(text)])
    local_parts = {
        token.likeness
        for token in matched
        if token.features[0] in ("address", "spelled_address")
    }
    ends = [token.end for token in matched]

    def has_no_overlap(token: Token) -> bool:
        next_index = bisect_right(ends, token.start)
        return next_index == len(matched) or token.end <= matched[next_index].start

    return _drop_overlapping_tokens(
        [
            *matched,
            *filter(
                has_no_overlap, [*_numbers(text), *_find_name_tokens(text, local_parts)]
            ),
        ]
    )


def build_token_graph(documents: Sequence[Sequence[Token]]) -> Graph:
    """Build a single graph for a batch of documents.

    Within a document, skip edges link each token to the first and previous tokens with the same ``likeness``,
    which creates cycles.
    """
    feature_rows, chain_edges, skip_edges = [], [], []
    for tokens in documents:
        nodes = list(enumerate(tokens, len(feature_rows)))
        feature_rows += [
            [feature in token.features for feature in FEATURES] for token in tokens
        ]
        chain_edges += [
            (src, dst)
            for (src, left), (dst, right) in pairwise(nodes)
            if right.start - left.end <= 1
        ]
        first_seen, last_seen = {}, {}
        for node_id, token in nodes:
            if token.likeness in first_seen:
                skip_edges += [
                    (src, node_id)
                    for src in {first_seen[token.likeness], last_seen[token.likeness]}
                ]
            if token.likeness:
                first_seen.setdefault(token.likeness, node_id)
                last_seen[token.likeness] = node_id
    edges = (
        np.array(pairs, np.int64).reshape(-1, 2) for pairs in (chain_edges, skip_edges)
    )
    return Graph(np.array(feature_rows, np.float64).reshape(-1, len(FEATURES)), *edges)


def _pattern_token(text: str, span: Span) -> Token:
    if span.kind == "email":
        return Token(
            span.start,
            span.end,
            text[span.start : span.end].partition("@")[0].lower(),
            ("address", "email"),
        )
    return _number_token(text, span.start, span.end)._replace(features=(span.kind,))


def _numbers(text: str) -> Iterator[Token]:
    for match in _NUMBER.finditer(text):
        if (
            len(match[0]) >= _MATCH_SUFFIX_DIGITS
            and not text[match.end() : match.end() + 1].isalnum()
        ):
            yield _number_token(text, *match.span())


def _number_token(text: str, start: int, end: int) -> Token:
    """Build a number token keyed on its trailing digits, so mentions match regardless of grouping or prefix."""
    digits = extract_digits(text[start:end])
    if len(digits) < _MATCH_SUFFIX_DIGITS:
        return Token(start, end, "", ("short_number",))
    shape = (
        "phone_like"
        if len(digits) < 13
        else "card_like" if len(digits) < 20 else "number"
    )
    return Token(
        start, end, digits[-_MATCH_SUFFIX_DIGITS:], (shape, *_nearest_cue(text, start))
    )


def _find_key_tokens(text: str) -> Iterator[Token]:
    """Yield tokens for long strings that mix letters and digits. Only context separates credentials from checksums."""
    for match in _KEY.finditer(text):
        if any(map(str.isdigit, match[0])) and any(map(str.isalpha, match[0])):
            yield Token(
                *match.span(),
                match[0],
                ("key_like", *_nearest_cue(text, match.start())),
            )


def _nearest_cue(text: str, start: int) -> list[str]:
    """Return the kind of the last cue word in the lookback window before ``start``, as a list of at most one item."""
    return [
        match.lastgroup
        for match in _CUE.finditer(text, max(start - _MAX_CUE_DISTANCE, 0), start)
    ][-1:]


def _find_name_tokens(text: str, local_parts: set[str]) -> Iterator[Token]:
    """Yield every occurrence of a word that the text introduces as a name or uses as a distinctive email local part."""
    target_words = {
        local_part
        for local_part in local_parts
        if not local_part.isalpha() and not local_part.isdigit()
    }
    features_by_start = {}
    for match in _INTRODUCED_NAME.finditer(text):
        if not text[match.start() - 1 : match.start()].isalnum():
            target_words.update(filter(None, match.groups()))
            features_by_start |= {
                match.start(1): ("introduced",),
                match.start(2): ("follows_introduced",),
            }
    for match in _WORD.finditer(text) if target_words else ():
        if match[0] in target_words:
            shape = "handle" if match[0] in local_parts else "capitalised"
            yield Token(
                *match.span(),
                match[0],
                (shape, *features_by_start.get(match.start(), ())),
            )


def _drop_overlapping_tokens(tokens: Sequence[Token]) -> list[Token]:
    non_overlapping: list[Token] = []
    for token in sorted(tokens, key=lambda token: (token.start, -token.end)):
        if not non_overlapping or non_overlapping[-1].end <= token.start:
            non_overlapping.append(token)
    return non_overlapping
