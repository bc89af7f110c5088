import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallycart.llm import queries, simhash
from tallycart.llm.components import connected_components
from tallycart.runtime import literal_frame
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_docs_df,
    generate_text,
    read_rows,
    words,
)


def reference_fingerprint(text):
    tokens = words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, 1))
        if tokens
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def groups_of(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_components_match_brute_force(spark, corpus):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    fingerprints = {fp for _, fp in rows}
    components = groups_of(fingerprints, brute_force_pairs(fingerprints, 3))
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    i
                    for i, other_fp in rows
                    if other_fp in components[fp] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in rows
    ]
    assert collect_sorted(queries.simhash_components(spark, corpus)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_small_tiles_preserve_connectivity_in_chains_and_dense_clusters(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(900):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(radius - 1, radius + 1))
        )
        fingerprints.append(
            rng.choice([fingerprints[2], fingerprints[-1], rng.choice(fingerprints)])
            ^ flip_mask
        )
    signed_fps = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = literal_frame(
        spark, [(fp,) for fp in signed_fps], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius, tile_size=8
    ).collect()
    assert groups_of(signed_fps, edges) == groups_of(
        signed_fps, brute_force_pairs(signed_fps, radius)
    )


@pytest.mark.parametrize("cells", [1, 10**5, 10**7])
def test_at_least_one_band_matches_after_three_bit_flips(cells):
    masks = [mask % 2**64 for mask in simhash._band_masks(3, cells)]
    assert all(2 ** mask.bit_count() >= cells for mask in masks)
    for seed in range(2000):
        flip_mask = sum(1 << bit for bit in random.Random(seed).sample(range(64), 3))
        assert any(not mask & flip_mask for mask in masks)


def test_connected_components_on_long_shuffled_chain(spark):
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(1001, 1000)]
    components_df = connected_components(
        literal_frame(spark, edges, "high long, low long")
    )
    assert dict(components_df.collect()) == {
        **dict.fromkeys(range(-99, 200), -100),
        1001: 1000,
    }


def test_deduplication_keeps_one_row_per_component(spark):
    near_duplicate = (20, generate_text(4, 60_000).upper() + " extra", "z")
    docs = make_docs_df(spark, [*EDGE_CASE_DOCS, near_duplicate]).withColumns(
        {name: F.lit(7) for name in ("identity", "place")}
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "identity") == sort_rows(
        (i, 7) for i in (1, 1, None, 3, 6, 7, -5, 9, 10, 11)
    )
