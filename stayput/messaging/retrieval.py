"""Retrieves help passages and documents relevant to subscriber searches and questions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.messaging.passages import Encoder, lexical_encoder
from stayput.operators.lookup import lookup_join
from stayput.operators.nearest import knn_join, filter_nonzero_embeddings
from stayput.operators.ranking import first_per_key, top_per_key
from stayput.operators.similarity import TIE_DECIMALS
from stayput.session import materialized, spread
from stayput.sources.schemas import PAIR_KEY

TOP_K = 3


def get_latest_searches(logs: DataFrame) -> DataFrame:
    """Return the latest search text for each user-product pair as ``query``."""
    searches = (
        logs.filter("kind = 'search'")
        .select(*PAIR_KEY, "ts", "event_id", "detail")
        .dropna()
    )
    return first_per_key(
        searches, PAIR_KEY, [F.desc("ts"), F.desc("event_id")]
    ).selectExpr(*PAIR_KEY, "detail AS query")


def retrieve_passages(
    searches: DataFrame,
    passages: DataFrame,
    k: int = TOP_K,
    encoder: Encoder = lexical_encoder,
) -> DataFrame:
    """Return the top ``k`` passages for each user-product pair's ``query``, among general and same-product passages.

    Only matches with positive cosine similarity are returned. Duplicate queries are common, so each distinct query is
    encoded once and matched once per scope (general or product). ``encoder`` must be the one used for ``passages``.
    """
    searches = materialized(searches)
    passage_key = ["doc_id", "passage_no"]
    # Wrap prod_id in a struct to make the join key null-safe, since general passages have a null product.
    scoped = searches.withColumn(
        "scope", F.expr("explode(array(struct(prod_id), struct(NULL AS prod_id)))")
    )
    embeddings = filter_nonzero_embeddings(
        materialized(encoder(spread(searches.select("query").distinct()), "query"))
    )
    queries = lookup_join(
        scoped.select("query", "scope").distinct(), embeddings, ["query"], "inner"
    )
    matches = knn_join(
        queries.select("*", "scope.prod_id"),
        filter_nonzero_embeddings(passages.drop("passage")).withColumn(
            "scope", F.struct("prod_id")
        ),
        k,
        ["query", "prod_id"],
        passage_key,
        within=["scope"],
        positive_only=True,
    )
    matches_by_scope = materialized(matches).select(
        "query", F.struct("prod_id").alias("scope"), *passage_key, "cosine"
    )
    candidates = lookup_join(scoped, matches_by_scope, ["query", "scope"], "inner")
    top_passages = top_per_key(
        candidates, PAIR_KEY, [F.round("cosine", TIE_DECIMALS).desc(), *passage_key], k
    )
    return top_passages.select(*PAIR_KEY, "rank", *passage_key, "cosine")


def select_questions(help_docs: DataFrame) -> DataFrame:
    """Return subscriber questions as ``question_id, embedding``."""
    return help_docs.filter("kind = 'question'").selectExpr(
        "doc_id AS question_id", "embedding"
    )


def find_nearest_documents(
    questions: DataFrame, documents: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the ``k`` nearest documents per question, using exact search over stored embeddings."""
    return knn_join(
        filter_nonzero_embeddings(questions),
        filter_nonzero_embeddings(documents),
        k,
        ["question_id"],
        ["doc_id"],
    )
