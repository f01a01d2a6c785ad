"""Helpers for building small synthetic test corpora."""

import re
import string
from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.session import create_small_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# Column names that the operators use internally or in their output, for testing name collisions.
CONFLICTING_COLUMNS = """score row kept key id node root n label words count weight epoch block position n_tokens digest payload
fingerprint listed features blocks sums document ticket""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 %%",
    "x",
    "ÉCOLE İzmir ΟΔΟΣ 😀",
    "all\xa0one\x1cword\x85",
    "a\x00b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate sentences of random synthetic words with occasional line breaks."""
    rng = Random(seed)
    syllables = "ba ne ti lo ru mi ka so ve du pra len".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (20, 2, 2, 1))[0] for word in words
    ).strip()


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a multi-partition DataFrame of texts with conflicting columns. IDs start at 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def write_corpus(spark: SparkSession, folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    for name, schema in SCHEMAS.items():
        create_small_df(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
