"""Declared schemas of the input tables."""

# Composite key that identifies a subscription: the (user, product) pair.
PAIR_KEY = ("user_id", "prod_id")

_TENSORS_TYPE = "array<struct<name string, shape array<int>, weights array<double>>>"
_TREES_TYPE = """array<array<struct<
    feature int, threshold double, missing_left boolean, left_node int, right_node int, leaf_value double>>>"""

SCHEMAS = {
    "subscriptions": """
        sbsc_id bigint, user_id string, prod_id string, sbsc_start_dt date, sbsc_end_dt date,
        holder_name string, email string, phone string""",
    "payments": """
        payment_id bigint, user_id string, prod_id string, ts timestamp, status string,
        amount decimal(18,2), coupon_amt decimal(18,2), received_at timestamp""",
    "plan_events": """
        plan_event_id bigint, user_id string, prod_id string, ts timestamp, plan_id string,
        plan_price decimal(18,2)""",
    "behavior_logs": """
        event_id bigint, user_id string, prod_id string, ts timestamp, kind string, detail string,
        received_at timestamp""",
    "landing_lines": """
        line_id bigint, feed string, file_name string, line_no int, body string, received_at timestamp""",
    "ai_user_metrics": """
        user_id string, prod_id string, score decimal(5,4), risk_level string, model_version string,
        scored_at timestamp""",
    "ai_scored_event": """
        id bigint, user_id string, prod_id string, event_type string, feature_date date, score decimal(5,4),
        threshold decimal(5,4), model_version string, explanation string, scored_at timestamp""",
    "ai_action_log": """
        id bigint, user_id string, prod_id string, action_type string, payload string, result string,
        related_event_id bigint, created_at timestamp""",
    "model_examples": """
        example_id bigint, feature_date date, x_static array<double>, x_seq array<array<double>>, label int""",
    "help_docs": "doc_id bigint, kind string, prod_id string, body string, embedding array<float>",
    "model_registry": f"""
        model_version string, feature_names array<string>, feature_means array<double>, base_margin double,
        trees {_TREES_TYPE}, lstm {_TENSORS_TYPE}, gru {_TENSORS_TYPE}""",
    "promo_rules": """
        rule_id bigint, rule_set string, priority int, risk_level string, min_score decimal(5,4),
        min_cancel_visits int, prod_id string, action_type string, coupon_id string, message_template string""",
}
