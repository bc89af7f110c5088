"""Weakly labelled training examples for the PII model, for corpora without annotations.

Corpus texts are labelled by pattern matching. Those labels cannot teach the model what the patterns miss, so
synthetic mentions are inserted as extra lines: names, credentials, reformatted numbers, and hard negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice
from random import Random
from string import ascii_letters, digits, hexdigits

from tallycart.llm.pii_patterns import Span, luhn_checksum, pattern_spans
from tallycart.llm.pii_tokens import CUES, INTRODUCTIONS, TITLES

# (prefix, value, kind), where kind is None if the value is not PII.
Mention = tuple[str, str, str | None]

_TOPICS_PER_TEXT = 5


def generate_weak_labels(
    texts: Sequence[str], count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` examples annotated with their PII spans, cycling through ``texts``."""
    random = Random(seed)
    return [_annotate(text, random) for text in islice(cycle(texts or [""]), count)]


def _annotate(text: str, random: Random) -> tuple[str, list[Span]]:
    lines = [(line, pattern_spans(line)) for line in text.split("\n")]
    generators = [
        _generate_name_mentions,
        _generate_email_mentions,
        _generate_phone_mentions,
        _generate_card_mentions,
        _generate_ip_mentions,
        _generate_secret_mentions,
        _generate_reference_mentions,
        _generate_reference_mentions,
        _generate_checksum_mentions,
    ]
    for generate_mentions in random.choices(generators, k=_TOPICS_PER_TEXT):
        first_mention, *variants = generate_mentions(random)
        for prefix, value, kind in [
            first_mention,
            *random.choices(variants, k=random.choice([0, 1, 1, 2, 4])),
        ]:
            line = f"{prefix} {value}"
            spans = [Span(kind, len(prefix) + 1, len(line))] if kind else []
            lines.insert(
                random.randint(0, len(lines)),
                (f"{line}, as noted elsewhere in this text.", spans),
            )

    spans, offset = [], 0
    for line, line_spans in lines:
        spans += [
            Span(kind, start + offset, end + offset) for kind, start, end in line_spans
        ]
        offset += len(line) + 1
    return "\n".join(line for line, _ in lines), spans


def _random_digits(random: Random, count: int) -> str:
    return "".join(random.choices(digits, k=count))


def _random_word(random: Random) -> str:
    return "".join(
        random.choice("bdklmnrstv") + random.choice("aeiou") for _ in range(3)
    )


def _random_key(random: Random) -> str:
    return "".join(
        random.choices(
            random.choice([hexdigits, ascii_letters + digits]), k=random.randint(20, 64)
        )
    )


def _generate_name_mentions(random: Random) -> list[Mention]:
    names = [_random_word(random).title() for _ in range(random.randint(1, 2))]
    first_mention = (random.choice([*TITLES, *INTRODUCTIONS]), " ".join(names), "name")
    return [
        first_mention,
        *[("then", name, "name") for name in (*names, " ".join(names))],
    ]


def _generate_email_mentions(random: Random) -> list[Mention]:
    local_part = f"{_random_word(random)}.{_random_word(random)}"
    variants = [
        ("to", f"{local_part}@example.org", "email"),
        ("to", f"{local_part} [at] example [dot] org", "email"),
    ]
    return [random.choice(variants), *variants, ("user", local_part, "email")]


def _generate_phone_mentions(random: Random) -> list[Mention]:
    area = _random_digits(random, 3)
    exchange = _random_digits(random, 3)
    line = _random_digits(random, 4)
    variants = [
        f"({area}) {exchange}-{line}",
        f"{exchange}-{line}",
        f"001 {area} {exchange} {line}",
    ]
    cued_mention = (random.choice(CUES["phone_cue"]), random.choice(variants), "phone")
    first_mention = random.choice(
        [cued_mention, ("at", f"+1 {area} {exchange} {line}", "phone")]
    )
    return [first_mention, *[("or", number, "phone") for number in variants]]


def _generate_card_mentions(random: Random) -> list[Mention]:
    payload = "4" + _random_digits(random, 14)
    number = payload + str(-luhn_checksum(payload + "0") % 10)
    dotted = ".".join(number[start : start + 4] for start in range(0, 16, 4))
    first_mention = random.choice(
        [("with", number, "card"), (random.choice(CUES["card_cue"]), dotted, "card")]
    )
    return [first_mention, ("again", dotted, "card"), ("again", number, "card")]


def _generate_ip_mentions(random: Random) -> list[Mention]:
    return [("from", ".".join(str(random.randrange(256)) for _ in range(4)), "ip")] * 2


def _generate_secret_mentions(random: Random) -> list[Mention]:
    key = _random_key(random)
    return [
        (f"{random.choice(CUES['secret_cue'])} =", key, "secret"),
        ("using", key, "secret"),
    ]


def _generate_checksum_mentions(random: Random) -> list[Mention]:
    key = _random_key(random)
    return [
        (random.choice(["see", "see", random.choice(CUES["checksum_cue"])]), key, None),
        ("see", key, None),
    ]


def _generate_reference_mentions(random: Random) -> list[Mention]:
    payload = _random_digits(random, 15)
    candidates = [
        payload + str((1 - luhn_checksum(payload + "0")) % 10),
        _random_digits(random, random.choice([8, 10, 12, 22])),
        "1.12.300",
    ]
    number = random.choice(
        [*candidates, f"20{_random_digits(random, 2)}-01-{random.randint(10, 28)}"]
    )
    prefixes = [
        "see",
        "see",
        random.choice(CUES["reference_cue"]),
        random.choice(CUES["secret_cue"]),
    ]
    return [(random.choice(prefixes), number, None), ("see", number, None)]
