"""Check each query that has a DuckDB SQL equivalent against that SQL on the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stayput.evaluation import duckdb_sql as evaluation_sql
from stayput.evaluation import queries as evaluation
from stayput.features import duckdb_sql as features_sql
from stayput.features import queries as features
from stayput.ingest import duckdb_sql as ingest_sql
from stayput.ingest import queries as ingest
from stayput.messaging import duckdb_sql as messaging_sql
from stayput.messaging import queries as messaging
from stayput.plans import duckdb_sql as plans_sql
from stayput.plans import queries as plans
from stayput.promotions import duckdb_sql as promotions_sql
from stayput.promotions import queries as promotions
from stayput.records import duckdb_sql as records_sql
from stayput.records import queries as records
from stayput.reports import duckdb_sql as reports_sql
from stayput.reports import queries as reports
from stayput.streaming import duckdb_sql as streaming_sql
from stayput.streaming import queries as streaming
from tests.support import (
    assert_tables_equal,
    get_dirty_data_dir,
    get_physical_plan,
    run_sql,
)

CASES = [
    (ingest.csv_extract, ingest_sql.CSV_EXTRACT_SQL),
    (ingest.csv_transform_validate, ingest_sql.CSV_TRANSFORM_VALIDATE_SQL),
    (ingest.metrics_csv_load, ingest_sql.METRICS_CSV_LOAD_SQL),
    (ingest.log_ingest, ingest_sql.LOG_INGEST_SQL),
    (ingest.log_quarantine, ingest_sql.LOG_QUARANTINE_SQL),
    (ingest.log_ingest_report, ingest_sql.LOG_INGEST_REPORT_SQL),
    (ingest.source_quality_report, ingest_sql.SOURCE_QUALITY_REPORT_SQL),
    (features.churn_label, features_sql.CHURN_LABEL_SQL),
    (features.payment_features, features_sql.PAYMENT_FEATURES_SQL),
    (features.plan_change_features, features_sql.PLAN_CHANGE_FEATURES_SQL),
    (features.behavior_features, features_sql.BEHAVIOR_FEATURES_SQL),
    (features.sequence_features, features_sql.SEQUENCE_FEATURES_SQL),
    (features.feature_store_build, features_sql.FEATURE_TABLE_SQL),
    (features.serving_snapshot, features_sql.SERVING_SNAPSHOT_SQL),
    (features.time_split, features_sql.TIME_SPLIT_SQL),
    (features.feature_profile, features_sql.FEATURE_PROFILE_SQL),
    (features.cancel_keyword_discovery, features_sql.CANCEL_KEYWORD_DISCOVERY_SQL),
    (evaluation.score_outcomes, evaluation_sql.SCORE_OUTCOMES_SQL),
    (evaluation.precision_at_k, evaluation_sql.PRECISION_AT_K_SQL),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (evaluation.pr_auc, evaluation_sql.PR_AUC_SQL),
    (evaluation.compute_metrics, evaluation_sql.METRICS_BY_PRODUCT_SQL),
    (evaluation.model_kpi_gate, evaluation_sql.MODEL_KPI_GATE_SQL),
    (evaluation.threshold_sweep, evaluation_sql.THRESHOLD_SWEEP_SQL),
    (evaluation.send_budget_threshold, evaluation_sql.SEND_BUDGET_THRESHOLD_SQL),
    (evaluation.score_deciles, evaluation_sql.SCORE_DECILES_SQL),
    (evaluation.warning_lead_time, evaluation_sql.WARNING_LEAD_TIME_SQL),
    (evaluation.score_drift, evaluation_sql.SCORE_DRIFT_SQL),
    (evaluation.risk_transitions, evaluation_sql.RISK_TRANSITIONS_SQL),
    (evaluation.factor_summary, evaluation_sql.FACTOR_SUMMARY_SQL),
    (records.user_metrics_upsert, records_sql.USER_METRICS_UPSERT_SQL),
    (promotions.promo_recommend, promotions_sql.PROMO_RECOMMEND_SQL),
    (promotions.rule_change_impact, promotions_sql.RULE_CHANGE_IMPACT_SQL),
    (promotions.coupon_cap, promotions_sql.COUPON_CAP_SQL),
    (promotions.coupon_cap_audit, promotions_sql.COUPON_CAP_AUDIT_SQL),
    (promotions.coupon_conversion, promotions_sql.COUPON_CONVERSION_SQL),
    (promotions.action_audit_trail, promotions_sql.ACTION_AUDIT_TRAIL_SQL),
    (promotions.ab_assign, promotions_sql.AB_ASSIGN_SQL),
    (promotions.ab_readout, promotions_sql.AB_READOUT_SQL),
    (promotions.ab_significance, promotions_sql.AB_SIGNIFICANCE_SQL),
    (messaging.corpus_embed, messaging_sql.CORPUS_EMBED_SQL),
    (messaging.passage_retrieval, messaging_sql.PASSAGE_RETRIEVAL_SQL),
    (messaging.vector_topk, messaging_sql.VECTOR_TOPK_SQL),
    (messaging.message_guardrails, messaging_sql.MESSAGE_GUARDRAILS_SQL),
    (reports.monthly_churn_rate, reports_sql.MONTHLY_CHURN_RATE_SQL),
    (reports.risk_dashboard, reports_sql.RISK_DASHBOARD_SQL),
    (reports.subscription_detail_view, reports_sql.SUBSCRIPTION_DETAIL_VIEW_SQL),
    (plans.promotion_run, plans_sql.PROMOTION_RUN_SQL),
    (plans.message_generation, plans_sql.MESSAGE_GENERATION_SQL),
    (streaming.stream_log_ingest, streaming_sql.ON_TIME_EVENTS_SQL),
    (streaming.deferred_event_merge, streaming_sql.MERGED_BEHAVIOR_COUNTS_SQL),
    (streaming.stream_behavior_features, streaming_sql.ON_TIME_BEHAVIOR_COUNTS_SQL),
    (streaming.stream_user_metrics_upsert, records_sql.LATEST_SCORES_SQL),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Collect each selected query's result and physical plan concurrently, since small jobs leave cores idle."""

    def run_query(query):
        df = query(spark, get_dirty_data_dir())
        return df.toArrow(), get_physical_plan(df)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_result_matches_sql(results, query, sql):
    (actual, plan), expected = results[query].result(), run_sql(
        get_dirty_data_dir(), sql
    )
    assert len(expected) > 0
    assert_tables_equal(actual, expected)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
