"""Chunks the help corpus into passages and provides the default text encoder."""

from collections.abc import Callable

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.functions.text import tokens
from stayput.session import spread
from stayput.sources.tables import Table

# An encoder takes a DataFrame and a text column name, and adds ``embedding``, an array of floats.
Encoder = Callable[[DataFrame, str], DataFrame]

CORPUS_KINDS = ("faq", "terms", "coupon")
PASSAGE_WORDS = 30

_WHITESPACE_CHARS = r" \t\r\n"


def passage_table(spark: SparkSession, path: str) -> Table:
    """Return the table of passages with their embeddings and their source document's product ID."""
    return Table(
        spark,
        path,
        "doc_id bigint, passage_no int, prod_id string, passage string, embedding array<float>",
    )


def filter_corpus(help_docs: DataFrame) -> DataFrame:
    """Filter help documents to the kinds included in the retrieval corpus."""
    return help_docs.filter(f"kind IN {CORPUS_KINDS}")


def split_into_passages(
    documents: DataFrame, max_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Split each ``body`` into consecutive passages of up to ``max_words`` words, joined by single spaces."""
    pattern = f"[^{_WHITESPACE_CHARS}]++(?:[{_WHITESPACE_CHARS}]++[^{_WHITESPACE_CHARS}]++){{0,{max_words - 1}}}+"
    passages = F.posexplode(F.regexp_extract_all("body", F.lit(pattern), 0)).alias(
        "passage_no", "passage"
    )
    return documents.select("doc_id", "prod_id", passages).withColumn(
        "passage", F.regexp_replace("passage", f"[{_WHITESPACE_CHARS}]+", " ")
    )


def lexical_encoder(rows: DataFrame, text: str) -> DataFrame:
    """Add a hashed bag-of-words embedding that counts tokens by the first byte of their MD5 digest."""
    buckets = F.transform(
        F.coalesce(tokens(text), F.array()),
        lambda token: F.substring(F.md5(token), 1, 2),
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [f"{byte:02x}" for byte in range(256)], "_bytes", "_counts"
    )
    return (
        vectorizer.transform(rows.withColumn("_bytes", buckets))
        .withColumn("embedding", vector_to_array(F.col("_counts"), "float32"))
        .drop("_bytes", "_counts")
    )


def embed_corpus(
    help_docs: DataFrame, table: Table, encoder: Encoder = lexical_encoder
) -> DataFrame:
    """Overwrite the passage table with the embedded corpus passages and return its contents."""
    table.replace(
        encoder(split_into_passages(spread(filter_corpus(help_docs))), "passage")
    )
    return table.read()
