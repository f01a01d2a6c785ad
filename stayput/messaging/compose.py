"""Generates a personalized message for each issued action and routes it by guardrail verdict."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.messaging.guardrails import Guardrails
from stayput.messaging.passages import Encoder, lexical_encoder
from stayput.messaging.retrieval import get_latest_searches, retrieve_passages
from stayput.operators.lookup import lookup_join
from stayput.reports.dashboard import get_top_factors
from stayput.session import cached, materialized
from stayput.sources.catalog import Sources
from stayput.sources.schemas import PAIR_KEY
from stayput.sources.tables import Table

# A writer takes message inputs and adds a ``message`` column.
Writer = Callable[[DataFrame], DataFrame]

# Template placeholders. Each is also a column of the message inputs.
PLACEHOLDERS = ("name", "coupon", "factor", "passage")

_MESSAGE_SCHEMA = """
    user_id string, prod_id string, rule_id bigint, doc_id bigint, passage_no int, message string, verdict string"""


def message_table(spark: SparkSession, path: str) -> Table:
    """Return a table of messages and their verdicts, used for both the outbox and rejected messages."""
    return Table(spark, path, _MESSAGE_SCHEMA)


def build_message_inputs(
    actions: DataFrame,
    sources: Sources,
    history: DataFrame,
    passages: DataFrame,
    encoder: Encoder = lexical_encoder,
) -> DataFrame:
    """Join each action to its rule's message template and the values for its placeholders.

    ``actions`` has one row per user-product pair with ``rule_id`` and ``coupon_id``, and is read twice.
    """
    pair_key = list(PAIR_KEY)
    passage_key = ["doc_id", "passage_no"]
    searches = get_latest_searches(sources.behavior_logs).join(
        actions, pair_key, "left_semi"
    )
    top_passages = materialized(
        retrieve_passages(searches, passages, 1, encoder).select(
            *pair_key, *passage_key
        )
    )
    names = sources.subscriptions.groupBy(pair_key).agg(
        F.expr("max_by(holder_name, sbsc_id) AS name")
    )
    offers = actions.selectExpr(*pair_key, "rule_id", "coupon_id AS coupon")
    return (
        lookup_join(
            offers,
            sources.promo_rules.select("rule_id", "action_type", "message_template"),
            ["rule_id"],
        )
        .join(names, pair_key, "left")
        .join(
            get_top_factors(history).selectExpr(*pair_key, "top_factor AS factor"),
            pair_key,
            "left",
        )
        .join(
            lookup_join(
                top_passages, passages.select(*passage_key, "passage"), passage_key
            ),
            pair_key,
            "left",
        )
    )


def fill_templates(message_inputs: DataFrame) -> DataFrame:
    """Render templates (the default writer). They are tokenized first, so substituted text is never re-expanded."""
    segments = F.regexp_extract_all(
        "message_template", F.lit(r"\{[a-z]+\}|[^{]+|\{"), 0
    )
    cases = " ".join(f"WHEN '{{{name}}}' THEN {name}" for name in PLACEHOLDERS)
    message = F.expr(
        f"array_join(transform(message, piece -> CASE piece {cases} ELSE piece END), '')"
    )
    return message_inputs.withColumn("message", segments).withColumn("message", message)


def write_messages(
    message_inputs: DataFrame,
    outbox: Table,
    rejected: Table,
    run_time: datetime,
    writer: Writer = fill_templates,
    guardrails: Guardrails = Guardrails(),
) -> DataFrame:
    """Append valid messages to ``outbox`` and the rest, untruncated, to ``rejected``, and return their union.

    Idempotent: rerunning with the same ``run_time`` appends nothing.
    """
    tag = f"run-{run_time.timestamp()}"
    # Messages contain PII (names), so they are cached rather than written to the scratch directory.
    with cached(
        writer(message_inputs)
        .withColumn("verdict", guardrails.verdict())
        .select(outbox.columns)
    ) as messages:
        accepted = outbox.append(messages.filter("verdict = 'ok'"), tag)
        return accepted.unionByName(
            rejected.append(messages.filter("verdict <> 'ok'"), tag)
        )
