"""Retrieval and guardrail queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stayput.messaging import retrieval
from stayput.messaging.guardrails import check_logged_messages
from stayput.messaging.index import VectorIndex
from stayput.messaging.passages import (
    Encoder,
    filter_corpus,
    embed_corpus,
    lexical_encoder,
    passage_table,
)
from stayput.session import new_scratch_path
from stayput.sources.catalog import Sources


def build_passage_table(
    spark: SparkSession, sf_dir: str, encoder: Encoder = lexical_encoder
) -> DataFrame:
    """Write a new passage table from the help corpus in ``sf_dir`` and return its contents."""
    table = passage_table(spark, new_scratch_path(spark, "passages"))
    return embed_corpus(Sources(spark, sf_dir).help_docs, table, encoder)


def corpus_embed(
    spark: SparkSession, sf_dir: str, encoder: Encoder = lexical_encoder
) -> DataFrame:
    """Split the FAQ, terms and coupon documents into 30-word passages and store them with their embeddings."""
    return build_passage_table(spark, sf_dir, encoder).drop("prod_id")


def passage_retrieval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three help passages for each user-product pair's latest search."""
    searches = retrieval.get_latest_searches(Sources(spark, sf_dir).behavior_logs)
    return retrieval.retrieve_passages(searches, build_passage_table(spark, sf_dir))


def vector_topk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three nearest help documents per question, using exact search over stored embeddings."""
    help_docs = Sources(spark, sf_dir).help_docs
    return retrieval.find_nearest_documents(
        retrieval.select_questions(help_docs), filter_corpus(help_docs)
    )


def vector_topk_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three help documents per question, using approximate search over a persisted vector index."""
    help_docs = Sources(spark, sf_dir).help_docs
    path = new_scratch_path(spark, "vector-index")
    return VectorIndex.build(filter_corpus(help_docs), path).search(
        retrieval.select_questions(help_docs)
    )


def message_guardrails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each logged message's length and whether it is empty, is too long or contains a banned phrase."""
    return check_logged_messages(Sources(spark, sf_dir).action_log)
