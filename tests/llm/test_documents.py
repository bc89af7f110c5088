import pytest
from pyspark.sql import functions as F

from tallycart.llm.documents import bounded_sample
from tests.llm.corpora import make_docs_df, generate_text


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(5, 1000), (100, 400)])
def test_bounded_sample_respects_limits_with_oversized_texts(
    spark, max_rows, max_bytes
):
    texts_df = make_docs_df(
        spark,
        [
            generate_text(seed, num_words)
            for seed in range(20)
            for num_words in (6, 500, 600)
        ],
    ).select("text")
    sample = bounded_sample(texts_df, F.octet_length("text"), max_rows, max_bytes)[
        "text"
    ].to_pylist()
    assert 0 < len(sample) <= max_rows
    assert sum(map(len, sample)) <= max_bytes
