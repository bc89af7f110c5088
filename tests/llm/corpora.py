"""Small synthetic test corpora and helpers for writing and reading them."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallycart.runtime import literal_frame
from tests.helpers import assert_same_rows

STOP_WORDS = "the of and to a in is that it for".split()


def generate_text(seed, num_words=120):
    """Generate synthetic text that passes the quality filters and shares no passage with text from other seeds."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )

    return " ".join(
        rng.choice(STOP_WORDS) if index % 3 == 0 else generate_word()
        for index in range(num_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null and duplicate ids, duplicate rows, unusual whitespace, and null, blank, tiny, repetitive or huge texts.
EDGE_CASE_DOCS = [
    (1, generate_text(1), "a"),
    (1, generate_text(1), "a"),
    (1, generate_text(2), "b"),
    (2, generate_text(1), None),
    (None, generate_text(1), "a"),
    (None, generate_text(3), "a"),
    (3, None, "b"),
    (4, "", ""),
    (5, " \t\n\x0b\x0c\r ", "b"),
    (6, "One", "É"),
    (7, "two\xa0words ÄÖ  x\x1cy\x85z \x00 😀\r\nend\r\nend\r\n", "a"),
    (8, "la " * 3000, "c"),
    (9, generate_text(4, 60_000), "c"),
    (10, f"{generate_text(5, 20)} {'x' * 300_000} {generate_text(6, 20)}", "c"),
    (11, f"{generate_text(5, 20)} {'x' * 300_000} {generate_text(7, 20)}", "c"),
    (-5, "la " * 20, None),
]


def make_docs_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text, source)`` tuples, or from texts using their index as the id."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "a")
        for doc_id, row in enumerate(rows)
    ]
    return literal_frame(spark, rows, "doc_id long, text string, source string")


def write_documents(data_dir, rows):
    ids, texts, sources = zip(*rows, strict=True) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(ids), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.nulls(len(ids), pa.int64()),
    }
    pq.write_table(pa.table(columns), f"{data_dir}/documents.parquet")
    return str(data_dir)


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_equals_sql(df, statement, data_dir, table):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())
