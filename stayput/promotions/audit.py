"""Audit logged actions against their linked score events."""

from pyspark.sql import DataFrame

from stayput.operators.lookup import lookup_join


def trace_actions(action_log: DataFrame, score_history: DataFrame) -> DataFrame:
    """Join each action to its score event and set ``finding`` to the first failed audit check, or ``ok``."""
    actions = action_log.drop("payload")
    events = score_history.selectExpr(
        "id AS related_event_id",
        "user_id AS scored_user",
        "prod_id AS scored_product",
        "model_version",
        "score",
        "threshold",
        "scored_at",
    )
    return lookup_join(actions, events, ["related_event_id"]).selectExpr(
        "id",
        "action_type",
        "result",
        "related_event_id",
        "model_version",
        "score",
        "threshold",
        """CASE WHEN related_event_id IS NULL THEN 'unlinked'
                WHEN NOT (user_id <=> scored_user AND prod_id <=> scored_product) THEN 'other_pair'
                WHEN created_at < scored_at THEN 'before_score'
                WHEN action_type = 'coupon' AND score < threshold THEN 'below_threshold'
                ELSE 'ok' END AS finding""",
    )
