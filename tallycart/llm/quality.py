"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.llm.documents import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    unique_column_name,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words of English, German, Spanish and French.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not or an but they
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la que el en y a los se del las un por con no una su para es al lo como más
    de la le et les des en un du une que est pour qui dans par plus pas au sur ne avec il
    """.split())

COUNT_COLUMNS = "n_words word_chars n_symbols n_stop_words n_capitals n_lines n_dup_lines n_repeat_words".split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``count``, or its ratio to the count named in ``per``, lies within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.count not in COUNT_COLUMNS or self.per not in (*COUNT_COLUMNS, None):
            raise ValueError(
                f"Rule {self.name!r} may only use the counts {', '.join(COUNT_COLUMNS)}."
            )

    def is_broken_by(self, counts: Column) -> Column:
        """Null, and so not broken, where the ratio has a zero below it."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return (value < F.lit(self.at_least)) | (value > F.lit(self.at_most))


TOO_SHORT = Rule("too_short", "n_words", at_least=50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5
)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("shouting", "n_capitals", per="word_chars", at_most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("short_lines", "n_words", per="n_lines", at_least=3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS``, the names of the ``broken_rules``, and ``kept``, replacing columns of those names.

    Every row is judged on its own, without a shuffle. A null text counts as empty: all its counts are 0.
    """
    verdict = unique_column_name(docs, "verdict")
    judged = docs.withColumn(verdict, _evaluate_rules(rules, stop_words))
    return judged.withColumns(
        {
            name: F.col(verdict)[name]
            for name in (*COUNT_COLUMNS, "broken_rules", "kept")
        }
    ).drop(verdict)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that break no rule, with all their columns unchanged."""
    verdict = unique_column_name(docs, "verdict")
    return (
        docs.withColumn(verdict, _evaluate_rules(rules, stop_words))
        .filter(F.col(verdict)["kept"])
        .drop(verdict)
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    """A generator of exactly one struct. Unlike a plain expression, it is never copied into a later filter."""

    def judge(counts: Column) -> Column:
        names = F.array(
            *[F.when(rule.is_broken_by(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        broken = F.array_compact(names)
        fields = [counts[name].alias(name) for name in COUNT_COLUMNS]
        return F.struct(
            *fields, broken.alias("broken_rules"), (F.size(broken) == 0).alias("kept")
        )

    text = text_or_empty()
    filled_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = bind_once(
        split_words(text),
        lambda words: bind_once(
            filled_lines, lambda lines: _compute_counts(text, words, lines, stop_words)
        ),
    )
    return F.explode(F.transform(F.array(counts), judge))


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {
            spelling
            for word in stop_words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _words_in_repeated_windows(words: Column) -> Column:
    """Sorting the three-word windows puts equal ones side by side, which takes n log n for a text of any length.

    Numbers sort far faster than text. So each window is first a 32-bit hash followed by its start, and only those
    whose hash repeats are spelled out and compared exactly.
    """

    def hashed(word: Column, start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(word, words[start + 1], words[start + 2]).cast("long"), 32
            )
            + start
        )

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, 3), " ").alias("text"),
            start.alias("start"),
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    suspects = _filter_duplicates_by_prefix(
        F.transform(first_words, hashed), lambda number: F.shiftright(number, 32)
    )
    repeated = _filter_duplicates_by_prefix(
        F.transform(suspects, spelled), lambda window: window["text"]
    )
    places = F.transform(
        repeated, lambda window: F.sequence(window["start"], window["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(places)))


def _filter_duplicates_by_prefix(
    values: Column, prefix: Callable[[Column], Column]
) -> Column:
    """The elements of an array that share the leading part of their sort order with another."""

    def pick(ordered: Column) -> Column:
        def has_twin(value: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (prefix(value) == prefix(before)) | (prefix(value) == prefix(after))

        return F.filter(ordered, has_twin)

    return bind_once(F.sort_array(values), pick)
