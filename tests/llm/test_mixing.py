from collections import Counter
from statistics import mean, variance
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallycart.llm import queries
from tallycart.llm.mixing import mix_sources, permuted
from tallycart.operators import ordering
from tallycart.runtime import literal_frame
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpora import make_docs_df, read_rows, words


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining, uncapped = sum(sizes.values()) - sum(capped.values()), [
            s for s in sources if s not in capped
        ]
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return shares | capped
        capped |= over_cap


def make_weights_df(spark, **weights):
    return literal_frame(spark, weights.items(), "source string, weight double")


@pytest.fixture(scope="module")
def numbered_docs(spark):
    """Return documents in which each word encodes its document ID and position."""
    sources = ["big"] * 90 + ["mid"] * 25 + ["tiny"] * 2 + ["unwanted"] * 3
    texts = [
        "  ".join(f"{doc_id}:{position}" for position in range(doc_id % 37 + 1))
        for doc_id in range(120)
    ]
    docs = make_docs_df(spark, list(zip(range(120), texts, sources, strict=True)))
    return docs.withColumns(
        {name: F.lit("mine") for name in ("origin", "wanted", "size", "epoch")}
    )


def test_source_word_counts_match_targets(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text", "source")
    expected = [(doc_id, len(words(text)), source) for doc_id, text, source in docs]
    sizes, sampled_counts = Counter(), Counter()
    rows = queries.source_mix(spark, corpus).collect()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = reference_targets(sizes)
    assert sort_rows((row.doc_id, row.size, row.source) for row in rows) == sort_rows(
        expected
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        assert abs(sampled_counts[row.source] - row.target) <= 0.5


def test_blocks_documents_and_usage_are_consistent(spark, numbered_docs):
    mix = mix_sources(
        numbered_docs,
        make_weights_df(spark, big=1, mid=1, tiny=5),
        block_words=16,
        shard_slots=10,
    )
    blocks = mix.blocks().collect()
    documents = mix.documents()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in documents.collect() for word in words(row.text)
    )
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter(dict(collect_sorted(mix.usage(), "doc_id", "taken")))
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 1 + 3 + 3
    assert max(word_counts.values()) == 3
    assert collect_sorted(documents.filter("source = 'tiny'")) == sort_rows(
        numbered_docs.filter("source = 'tiny'").collect() * 3
    )
    assert "unwanted" not in {block.source for block in blocks}


def test_sampling_depends_on_seed_not_partitioning(spark, numbered_docs):
    def collect_usage(docs, seed):
        return collect_sorted(
            mix_sources(
                docs, make_weights_df(spark, big=1, mid=1), block_words=16, seed=seed
            ).usage()
        )

    assert (
        collect_usage(numbered_docs, 1)
        == collect_usage(numbered_docs.repartition(7), 1)
        != collect_usage(numbered_docs, 2)
    )


@pytest.mark.usefixtures("cluster_plans")
def test_layout_spreads_duplicate_rows_across_partitions(spark):
    docs = make_docs_df(spark, [(None, "one two three", "a")] * 4000)
    with mock.patch.object(
        ordering, "one_task_per_slice", wraps=ordering.one_task_per_slice
    ) as partition_spy:
        layout = mix_sources(docs, make_weights_df(spark, a=1)).layout
    (rows_df,) = [
        call.args[0]
        for call in partition_spy.call_args_list
        if "serial" in call.args[0].columns
    ]
    partition_sizes = rows_df.groupBy(ordering.RANGE_PARTITION_ID).count()
    assert max(count for _, count in partition_sizes.collect()) < 1000
    assert sorted(row.offset for row in layout.collect()) == list(range(0, 12_000, 3))


@pytest.mark.usefixtures("cluster_plans")
def test_many_sources_meet_targets_without_partition_skew(spark):
    sizes = {f"site-{i}": i * i % 53 for i in range(3000)}
    docs = make_docs_df(
        spark, [(1, "word " * size, source) for source, size in sizes.items()]
    )
    with mock.patch.object(
        ordering, "one_task_per_slice", wraps=ordering.one_task_per_slice
    ) as partition_spy:
        rows = (
            mix_sources(docs, queries.round_robin_weights(docs), block_words=16)
            .usage()
            .collect()
        )
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(sizes)
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in rows)
    for call in partition_spy.call_args_list:
        partition_sizes = [
            count
            for _, count in call.args[0]
            .groupBy(ordering.RANGE_PARTITION_ID)
            .count()
            .collect()
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4


def test_shard_counts_have_multinomial_mean_and_variance(spark):
    docs = make_docs_df(spark, [(1, "x " * 20_000, "a"), (2, "y " * 20_000, "b")])
    slots = mix_sources(
        docs, make_weights_df(spark, a=1, b=3), block_words=1, shard_slots=100
    ).slots
    counts = [
        row[1]
        for row in slots.groupBy("shard")
        .agg(F.count_if(F.col("stream.source") == "a"))
        .collect()
    ]
    assert mean(counts) == 25
    assert variance(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


@pytest.mark.parametrize("count", [1, 2, 97, 1000])
def test_index_permutation_is_bijective(spark, count):
    positions = [
        row[0]
        for row in spark.range(count)
        .select(permuted(F.col("id"), F.lit(count), F.lit(5)))
        .collect()
    ]
    assert sorted(positions) == list(range(count))
    assert sum(position == index for index, position in enumerate(positions)) <= 5
