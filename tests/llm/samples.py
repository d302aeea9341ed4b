"""Small synthetic corpora and helpers for the tests."""

import os
import random
import re

import duckdb

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their internal temporary columns.
COLLIDING_COLUMNS = """row key block group place value range weight cell content part item stretch bit
    candidates masked label lot size expected before token known posted count id point""".split()


def get_sample_folder(dataset: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def read_sample_rows(table: str, columns: str, dataset: str = "sf0.001") -> list[tuple]:
    return duckdb.sql(
        f"SELECT {columns} FROM '{get_sample_folder(dataset)}/{table}.parquet'"
    ).fetchall()


def run_sql(statement: str, table: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW {table} AS FROM '{get_sample_folder()}/{table}.parquet'"
    )
    return sorted(connection.sql(statement).fetchall())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu zé".split()
    word_ids = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def make_document(doc_id, text, source="web", lang="en") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    return [
        make_document(1, None),
        make_document(2, ""),
        make_document(3, " \t\n"),
        make_document(4, "one"),
        make_document(5, generate_text(5, 60_000)),
        make_document(6, "x" * 300_000),
        make_document(7, generate_text(7, 40), source=None, lang=None),
        make_document(8, generate_text(7, 40)),
        make_document(9, generate_text(9, 30)),
        make_document(9, generate_text(9, 30)),
        make_document(10, generate_text(10, 30)),
        make_document(10, generate_text(11, 30)),
        make_document(None, generate_text(12, 30)),
        make_document(
            -(2**63), "\N{BUS} naïve 公交车\N{NO-BREAK SPACE}stop", source="zé"
        ),
        (None, None, None, None, None),
    ]


def make_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, schema).coalesce(3)


def add_colliding_columns(df):
    """Add columns whose names collide with the operators' temporary columns, plus one with a dotted name."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*COLLIDING_COLUMNS, "a.b"])
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in [*COLLIDING_COLUMNS, "a.b"]
    )
