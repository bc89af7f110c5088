import corpus_pipeline
from tallycart.llm import bpe, queries
from tallycart.runtime import materialize_to_parquet
from tests.helpers import collect_sorted
from tests.llm.corpora import generate_text, words, write_documents


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The email address is synthetic.
    rows = [
        (0, "too short", "a"),
        (1, generate_text(1) + " jo@example.org", "b"),
        (2, generate_text(3), "a"),
        (99, generate_text(3), "b"),
    ]
    corpus_dir = write_documents(
        tmp_path, rows + [(seed, generate_text(seed), "a") for seed in range(10, 30)]
    )
    docs = queries.read_corpus_table(spark, corpus_dir, "documents")
    results = [
        docs := materialize_to_parquet(stage(spark, docs, corpus_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    filtered_df, deduped_df, masked_df, mixed_df, encoded_df = results

    assert all(
        df.dtypes == queries.read_corpus_table(spark, corpus_dir, "documents").dtypes
        for df in results[:-1]
    )
    assert {row.doc_id for row in filtered_df.collect()} == {1, 2, 99, *range(10, 30)}
    assert {row.doc_id for row in deduped_df.collect()} == {1, 2, *range(10, 30)}
    assert collect_sorted(masked_df.filter("doc_id != 1"), "text") == collect_sorted(
        deduped_df.filter("doc_id != 1"), "text"
    )
    masked_text = generate_text(1) + " [EMAIL]"
    assert (
        collect_sorted(mixed_df.filter("source = 'b'"), "text", "n_chars")
        == [(masked_text, len(masked_text))] * 3
    )
    assert sum(len(words(row.text)) for row in mixed_df.collect()) == 22 * 120 + 1
    decoded_df = bpe.decode_tokens(encoded_df, queries.load_vocabulary()).selectExpr(
        "doc_id", "string(decoded)"
    )
    assert collect_sorted(decoded_df) == collect_sorted(mixed_df, "doc_id", "text")


def test_pipeline_runs_end_to_end(spark, corpus, empty_corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    assert bool(rows) == (corpus != empty_corpus)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )
