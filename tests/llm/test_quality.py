import pytest
from pyspark.sql import functions as F

from tallycart.llm import queries, query_sql
from tallycart.llm.quality import Rule, assess_quality, filter_by_quality
from tests.helpers import collect_sorted
from tests.llm.corpora import assert_equals_sql, make_docs_df, generate_text


def test_verdicts_match_reference_sql(spark, corpus):
    assert_equals_sql(
        queries.quality_verdicts(spark, corpus),
        query_sql.QUALITY_VERDICTS,
        corpus,
        "documents",
    )


def test_counts_match_hand_computed_values(spark):
    row = assess_quality(
        make_docs_df(spark, ["a b c #d\n \n \na b c #d\nThe 😀 | a b"])
    ).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_stop_words) == (
        13,
        17,
        3,
        4,
    )
    assert (row.n_lines, row.n_dup_lines, row.n_repeat_words, row.n_capitals) == (
        3,
        1,
        8,
        1,
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = generate_text(1)
    text_by_rule = {
        None: generate_text(1, 50),
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": f"{clean_text} {'x' * 2000}",
        "symbols": clean_text.replace(" ", " # ", 20),
        "stop_words": clean_text.replace(" ", "q "),
        "shouting": clean_text.upper(),
        "repeated_lines": clean_text + "\nmenu" * 5,
        "short_lines": "\n".join(f"the {i}th" for i in range(50)),
    }
    verdicts = (
        assess_quality(make_docs_df(spark, list(text_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.broken_rules, row.kept) for row in verdicts] == [
        ([rule] if rule else [], not rule) for rule in text_by_rule
    ]


def test_rules_are_configurable_and_validated(spark):
    docs = make_docs_df(spark, ["uno dos", "uno dos tres", "tres", None])
    rules = [Rule("stop", "n_stop_words", per="n_words", at_least=0.5)]
    assert collect_sorted(filter_by_quality(docs, rules, {"uno"}), "doc_id") == [
        (0,),
        (3,),
    ]
    assert filter_by_quality(docs, []).count() == 4
    with pytest.raises(ValueError, match="counts"):
        Rule("typo", "n_wrods")


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    docs = make_docs_df(spark, [generate_text(1), "x"]).withColumns(
        {name: F.lit("mine") for name in ("kept", "verdict", "a.b")}
    )
    assert filter_by_quality(docs).collect() == docs.filter("doc_id = 0").collect()
    assert collect_sorted(assess_quality(docs), "kept", "verdict") == [
        (False, "mine"),
        (True, "mine"),
    ]


def test_filter_tokenizes_once_without_shuffles_or_python_udfs(spark, data_dir):
    filtered_df = filter_by_quality(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count("split(") == plan.count("flatten(") == 1
