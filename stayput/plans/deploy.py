"""Model deployment: promote a new version, preferably its int8-quantized copy, only if it meets the KPI targets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.evaluation.metrics import KpiTargets, ranking_metrics, with_kpi_checks
from stayput.features.snapshots import SNAPSHOT_KEY
from stayput.models.assessment import round_scores
from stayput.models.backtests import score_labelled
from stayput.models.registry import ModelRegistry
from stayput.session import create_small_df

_EVALUATION_SCHEMA = """model_version string, n bigint, positives bigint, roc_auc double, pr_auc double, precision_at_k double,
            mean_score double, passed boolean"""
_EMPTY_METRICS = (0, 0, None, None, None, None, False)


def deploy(
    registry: ModelRegistry,
    candidate: str,
    test_df: DataFrame,
    targets: KpiTargets = KpiTargets(),
) -> DataFrame:
    """Evaluate a published ``candidate``, its quantized copy and the production model on the same labelled snapshots.

    Deploys the quantized copy if it passes, else the candidate if it passes; otherwise keeps the current version.
    Raises ``ValueError`` if neither passes and there is no current version. Returns each version's metrics with
    ``passed`` and ``in_service`` flags. The decision is stored with the metrics and reused for the same candidate.
    """
    spark = test_df.sparkSession
    deployments = registry.deployments()
    results = next(
        (
            record["tests"]
            for record in deployments
            if record.get("candidate") == candidate
        ),
        None,
    )
    if results is None:
        quantized = f"{candidate}-int8"
        fallback_versions = [record["version"] for record in deployments[-1:]]
        if quantized not in registry.versions():
            registry.publish(
                quantized, registry.load(candidate), {"copy_of": candidate}, int8=True
            )
        results = _evaluate_versions(
            registry,
            list(dict.fromkeys([quantized, candidate, *fallback_versions])),
            test_df,
            targets,
        )
        eligible = [
            result["model_version"] for result in results if result["passed"]
        ] + fallback_versions
        if not eligible:
            raise ValueError(
                f"{candidate} misses the KPIs, and there is no version in service to keep: {results}"
            )
        registry.put_into_service(eligible[0], candidate=candidate, tests=results)
    results_df = create_small_df(
        spark, [list(result.values()) for result in results], _EVALUATION_SCHEMA
    )
    return results_df.withColumn(
        "in_service", F.col("model_version") == registry.in_service()
    )


def _evaluate_versions(
    registry: ModelRegistry,
    versions: list[str],
    test_df: DataFrame,
    targets: KpiTargets,
) -> list[dict]:
    """Load each version from the registry and return its metrics and KPI check result."""
    scored = score_labelled(
        test_df, {version: registry.load(version) for version in versions}
    )
    mean_scores = scored.groupBy("model_version").agg(
        F.avg("score").alias("mean_score")
    )
    metrics = ranking_metrics(
        round_scores(scored), SNAPSHOT_KEY, ["model_version"]
    ).join(mean_scores, "model_version")
    results_df = with_kpi_checks(metrics, targets).select(*metrics.columns, "passed")
    by_version = {row.model_version: row for row in results_df.collect()}
    return [
        dict(
            zip(results_df.columns, by_version.get(version, (version, *_EMPTY_METRICS)))
        )
        for version in versions
    ]
