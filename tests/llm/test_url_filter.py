import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallycart.llm import queries, query_sql, url_filter
from tallycart.runtime import literal_frame
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpora import assert_equals_sql

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com/en",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com?/en/",
    "http://example.com:80/en/",
    "http://É.net/es/a\nb#c?d",
    "http://.net/fr/?to=http://com/",
    "http://net/es/" + "x/" * 100_000,
    "http://" + "a." * 100_000 + "com/",
] * 2


def make_rules_df(spark, rows):
    return literal_frame(spark, rows, "host string, path string, verdict string")


def make_pages_df(spark, urls):
    return literal_frame(spark, enumerate(urls), "page_id long, url string")


def test_verdicts_match_reference_sql(spark, data_dir):
    assert_equals_sql(
        queries.url_verdicts(spark, data_dir), query_sql.URL_VERDICTS, data_dir, "pages"
    )


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []])
def test_edge_case_urls_match_reference_sql(spark, tmp_path, urls):
    ids = pa.array([i % 16 or None for i in range(len(urls))], pa.int64())
    pq.write_table(
        pa.table({"page_id": ids, "url": pa.array(urls, pa.string())}),
        tmp_path / "pages.parquet",
    )
    assert_equals_sql(
        queries.url_verdicts(spark, str(tmp_path)),
        query_sql.URL_VERDICTS,
        tmp_path,
        "pages",
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_many_rules_match_brute_force_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    monkeypatch.setattr(url_filter, "_RULES_PER_TASK", 50)
    if colliding:
        monkeypatch.setattr(url_filter, "_digest", lambda rule: F.xxhash64(rule) % 4)
    rng = random.Random(1)

    def random_host_and_path():
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4))
        ), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    url_parts = [random_host_and_path() for _ in range(400)]

    def match_rule(host, path):
        matches = [
            (h, p, v)
            for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    index = url_filter.build_rule_index(make_rules_df(spark, rules))
    verdicts_df = url_filter.apply_url_rules(
        make_pages_df(spark, [f"https://{host}{path}" for host, path in url_parts]),
        index,
        "block",
    )
    expected = [
        (page_id, *match_rule(*parts)) for page_id, parts in enumerate(url_parts)
    ]
    assert collect_sorted(verdicts_df, "page_id", "rule", "verdict") == sort_rows(
        expected
    )


def test_handles_empty_and_edge_case_rules_with_conflicting_columns(spark):
    pages = make_pages_df(spark, ["http://a.org"]).withColumns(
        {name: F.lit(1) for name in ("host", "rule", "entry")}
    )
    for rules, expected in (
        ([], (None, "allow")),
        ([("ORG", None, "block"), (None, "/", "block")], ("org", "block")),
    ):
        verdicts_df = url_filter.apply_url_rules(
            pages, url_filter.build_rule_index(make_rules_df(spark, rules))
        )
        assert collect_sorted(verdicts_df, "host", "entry", "rule", "verdict") == [
            ("a.org", 1, *expected)
        ]


def test_rejects_malformed_and_oversized_rule_lists(spark):
    with pytest.raises(ValueError, match="2 rules lack"):
        url_filter.build_rule_index(
            make_rules_df(spark, [("a", "x", "block"), ("a", "/", None)])
        )
    with pytest.raises(ValueError, match="limit"):
        url_filter.build_rule_index(
            make_rules_df(spark, [("a", "/", "block")]), max_bytes=10
        )
