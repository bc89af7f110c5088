import hashlib
import sys

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallycart.llm import bpe, queries
from tallycart.runtime import literal_frame
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpora import make_docs_df, read_rows

BYTES = {bytes([byte]): byte for byte in range(256)}


def reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return reference_encoder(vocabulary)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, expected_ids):
    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text or "")
        ]
        return doc_id, len(token_ids), *digests

    expected = [
        build_expected_row(*row)
        for row in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert collect_sorted(queries.bpe_round_trip(spark, corpus)) == sort_rows(expected)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text("aeht 's\n", max_size=80)
    | st.text("-=_.0")
)
def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary, expected_ids, text):
    assert vocabulary.encoder.encode(text).tolist() == expected_ids(text)


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    vocabulary, expected_ids
):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The contraction is a single token after a letter or digit; any other symbol is grouped with the apostrophe.
    texts = [f"{character}'s" for character in characters]
    assert [
        text
        for text in texts
        if vocabulary.encoder.encode(text).tolist() != expected_ids(text)
    ] == []


def test_merge_rank_takes_precedence_over_longest_match():
    vocabulary = bpe.Vocabulary(
        {**BYTES, b"bc": 256, b"ab": 257, b"cd": 258, b"abcd": 259}
    )
    assert vocabulary.encoder.encode("abc").tolist() == [ord("a"), 256]
    for text in ("abcd", "abcde", "ababcdcd"):
        assert vocabulary.encoder.encode(text).tolist() == reference_encoder(
            vocabulary
        )(text)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})


def test_encode_and_decode_overwrite_existing_output_columns(spark, vocabulary):
    docs_df = make_docs_df(spark, ["<|endoftext|> 😀", None]).withColumns(
        {"token_ids": F.lit(1), "Decoded": F.lit(2)}
    )
    decoded_df = bpe.decode_tokens(bpe.encode_texts(docs_df, vocabulary), vocabulary)
    assert collect_sorted(decoded_df, "doc_id", "decoded") == [
        (0, "<|endoftext|> 😀".encode()),
        (1, b""),
    ]


def test_null_and_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [999], [-1]]
    tokens_df = literal_frame(
        spark, enumerate(token_id_lists), "n int, token_ids array<int>"
    )
    decoded_df = bpe.decode_tokens(tokens_df, bpe.Vocabulary(BYTES))
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]
