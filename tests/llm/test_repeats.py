import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallycart.llm import queries, query_sql, repeats
from tallycart.llm.repeats import remove_repeated_passages
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpora import assert_equals_sql, make_docs_df, generate_text, words


def brute_force_deduplicate(texts, width):
    seen = set()
    for doc_id, text in enumerate(texts):
        tokens = words(text)
        ngrams = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(width)
        }
        seen.update(ngrams)
        yield doc_id, " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        ), len(removed)


def test_removed_passages_match_reference_sql(spark, corpus):
    assert_equals_sql(
        queries.repeated_passages(spark, corpus),
        query_sql.REPEATED_PASSAGES,
        corpus,
        "documents",
    )


@pytest.mark.parametrize(
    ("width", "crowd"), [(1, 3), (2, 1000), (5, 3), (13, 3), (13, 1000)]
)
def test_matches_brute_force_with_many_shards_and_skewed_anchors(spark, width, crowd):
    rng = random.Random(width)
    vocabularies = [["a", "b"], ["a", "ab", "b", "é"], words(generate_text(1, 400))]
    texts = [
        " ".join(rng.choices(rng.choice(vocabularies), k=rng.randint(0, 70)))
        for _ in range(150)
    ]
    texts += [
        f"{generate_text(seed, 9)}\n{generate_text(0, 25)}\t{generate_text(-seed - 1000, 7)}"
        for seed in range(1, 60)
    ]
    rng.shuffle(texts)
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, texts), width, shard_bytes=2000, crowd=crowd
    )
    assert collect_sorted(deduped_df, "doc_id", "kept_text", "n_removed") == sort_rows(
        brute_force_deduplicate(texts, width)
    )


def test_fully_removes_duplicate_too_long_for_one_automaton(spark):
    deduped_df = remove_repeated_passages(
        make_docs_df(spark, [generate_text(1, 150_000)] * 2)
    )
    assert collect_sorted(deduped_df, "doc_id", "n_removed") == [(0, 0), (1, 150_000)]


def test_duplicate_rows_exceeding_shard_size_are_processed_once(spark):
    rows = [
        (0, "a b c", "a"),
        *[(1, "x a b c", "a"), (None, "a b c y", "a"), (2, None, None)] * 100,
    ]
    docs = make_docs_df(spark, rows).withColumn("identity", F.lit("mine"))
    with mock.patch.object(
        repeats, "_cut_in_shards", wraps=repeats._cut_in_shards
    ) as shard_spy:
        deduped_df = remove_repeated_passages(docs, 3, shard_bytes=2000)
    assert shard_spy.call_args.args[0].count() == 4
    assert collect_sorted(deduped_df) == collect_sorted(
        remove_repeated_passages(docs, 3)
    )
    assert collect_sorted(deduped_df, "doc_id", "kept_text") == sort_rows(
        [(0, "a b c"), *[(1, "x"), (None, "y"), (2, "")] * 100]
    )


def test_reports_removed_ranges_and_preserves_extra_columns(spark):
    docs = make_docs_df(spark, ["a b c d", "x a b c y b c d", "a b", "c d"])
    deduped_df = remove_repeated_passages(
        docs.withColumns(
            {name: F.lit("mine") for name in ("shard", "n_words", "anchor")}
        ),
        3,
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.removed for row in rows] == [[], [(1, 4), (5, 8)], [], []]
    assert (rows[1].kept_text, rows[1].n_words, rows[1].shard, rows[1].anchor) == (
        "x y",
        8,
        "mine",
        "mine",
    )


def test_documents_are_scanned_once(spark, data_dir):
    result = queries.repeated_passages(spark, data_dir)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert plan.count("FileScan") == 1
