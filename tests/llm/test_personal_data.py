"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

import dataclasses
import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycart.llm import personal_data, queries
from tallycart.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from tallycart.llm.skip_chain import Graph, SkipChainCrf
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpora import make_docs_df, generate_text, read_rows


def reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char in "0123456789"]

    def is_valid_card(match):
        weighted = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return (
            13 <= len(weighted) <= 19
            and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
        )

    detectors = {
        "email": (
            (
                r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
                if "@" in text
                else "@"
            ),
            bool,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module", params=["data_dir", "empty_corpus"])
def model(spark, request):
    corpus_dir = request.getfixturevalue(request.param)
    return personal_data.train_personal_data(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )


def found(text, model):
    return [
        (kind, text[start:end])
        for kind, start, end in personal_data.detect_spans([text], model)[1][0]
    ]


def test_spans_match_reference_without_false_positives(spark, corpus):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        secrets = [
            ("secret", *match.span(1))
            for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text or "")
        ]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(spans).encode()).hexdigest(),
            format_spans(spans + secrets),
        )

    expected = [
        build_expected_row(*row)
        for row in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert collect_sorted(queries.personal_data_spans(spark, corpus)) == sort_rows(
        expected
    )


@settings(max_examples=3000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._-+ (1.é٣😀",
                "a@b.c",
                "255",
                "256",
                "007",
                "1.2.",
                "+1",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_time_search_matches_reference_regexes(parts):
    assert pattern_spans("".join(parts)) == reference_spans("".join(parts))


def test_detection_takes_linear_time_on_repetitive_input(model):
    start_time = time.process_time()
    texts = [
        "a" * 300_000 + "@ [at]",
        "1" * 300_000,
        "1." * 150_000,
        "1.2.3." + "0" * 300_000,
        "Dr Ab " * 20_000,
    ]
    personal_data.detect_spans(
        [*texts, "a1" * 150_000, "key a1b2c3d4e5f6g7h8i9j0 " * 20_000], model
    )
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("first", "later", "expected"),
    [
        (
            "Ask Dr. Mira Okafor",
            "Okafor",
            [("name", "Mira Okafor"), ("name", "Okafor")],
        ),
        (
            "on +44 20 7946 0958",
            "020 7946 0958",
            [("phone", "+44 20 7946 0958"), ("phone", "020 7946 0958")],
        ),
        (
            "to jo.bloggs@example.org",
            "jo.bloggs",
            [("email", "jo.bloggs@example.org"), ("email", "jo.bloggs")],
        ),
        (
            "by 4111111111111111",
            "4111.1111.1111.1111",
            [("card", "4111111111111111"), ("card", "4111.1111.1111.1111")],
        ),
    ],
)
def test_skip_edges_propagate_labels_to_distant_mentions(model, first, later, expected):
    text = f"{first} {generate_text(1, 2000)} {later} again."
    assert found(text, model) == expected
    assert found(text.removeprefix(first), model) == []
    if expected[0][0] in ("phone", "card"):
        assert (
            found(text, dataclasses.replace(model, skip=np.zeros_like(model.skip)))
            == expected[:1]
        )


def test_context_cues_classify_numbers_without_pattern_match(model):
    assert found("Tel: (020) 7946-0958, or jo [at] example [dot] org.", model) == [
        ("email", "jo [at] example [dot] org"),
        ("phone", "(020) 7946-0958"),
    ]
    clean_text = "Order 20794609581 of 2018-07-01, version 1.2.3.400, item 4111111111111112, in Paris.\n"
    assert found(clean_text, model) == found(clean_text * 50, model) == []


@pytest.mark.parametrize(
    "key", ["0badc0de" * 5, "Zm9v/YmFy+MDEy_made-up9x==", "ab4111111111111111cdef"]
)
def test_secret_label_propagates_to_all_occurrences_of_key(model, key):
    def find_secrets(text, crf=model):
        return [value for kind, value in found(text, crf) if kind == "secret"]

    suffix = f"{generate_text(1, 2000)} with {key} again."
    assert find_secrets(f'API_KEY="{key}" {suffix}') == [key, key]
    assert find_secrets(
        f'API_KEY="{key}" {suffix}',
        dataclasses.replace(model, skip=np.zeros_like(model.skip)),
    ) == [key]
    assert find_secrets(f"commit {key} {suffix}") == find_secrets(suffix) == []


def test_cue_words_in_ordinary_text_are_not_flagged(model):
    assert (
        found(
            "The key date is 2018-07-01, the secret is counterrevolutionaries, a token 12345678.",
            model,
        )
        == []
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(1)
    crf = SkipChainCrf(
        rng.normal(size=(4, 3)), rng.normal(size=(3, 3)), rng.normal(size=(3, 3)) / 2
    )
    for skip_edges, tolerance in (([(0, 3)], 2e-3), ([(0, 3), (2, 3)], 0.03)):
        graph = Graph(np.eye(4), np.array([(0, 1), (1, 2)]), np.array(skip_edges))
        exact = np.zeros((4, 3))
        for labels in np.ndindex(3, 3, 3, 3):
            score = crf.unary[range(4), labels].sum() + sum(
                crf.chain[labels[a], labels[b]] for a, b in graph.chain
            )
            exact[range(4), labels] += np.exp(
                score + sum(crf.skip[labels[a], labels[b]] for a, b in skip_edges)
            )
        assert crf.beliefs(graph) == pytest.approx(
            exact / exact.sum(axis=1, keepdims=True), abs=tolerance
        )


def test_masking_only_changes_detected_spans(spark, model):
    texts = ["😀 a@10.0.0.1 and 10.0.0.2, +1 (555) 010-9999.", "nothing here", "", None]
    docs = make_docs_df(spark, texts).withColumns(
        {"masked": F.lit(1), "spans": F.lit(2)}
    )
    masked_df = personal_data.mask_personal_data(docs, model)
    assert masked_df.columns == docs.columns
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == [
        "😀 [EMAIL] and [IP], [PHONE].",
        *texts[1:],
    ]
    assert (
        personal_data.find_personal_data(docs, model).filter("size(spans) = 4").count()
        == 1
    )
