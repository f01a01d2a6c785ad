"""Model evaluation and comparison on labelled data."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.evaluation.metrics import DEFAULT_K, ranking_metrics
from stayput.functions.risk import RiskThresholds, risk_level
from stayput.models.cells import PROBABILITY_CLIP
from stayput.models.ensemble import Ensemble
from stayput.models.examples import filter_labelled
from stayput.session import materialized


class Model(Protocol):
    """Interface for models that add a churn probability as the ``score`` column."""

    def transform(self, df: DataFrame) -> DataFrame: ...


def evaluate(
    model: Model, examples: DataFrame, key_cols: Sequence[str], k: int = DEFAULT_K
) -> DataFrame:
    """Return one row of ranking metrics on labelled examples, breaking top-``k`` ties by ``key_cols`` descending."""
    scored = round_scores(model.transform(filter_labelled(examples))).select(
        *key_cols, "score", "label"
    )
    return ranking_metrics(materialized(scored), key_cols, k=k)


def round_scores(scored: DataFrame) -> DataFrame:
    """Round scores to nine decimal places so floating-point noise does not affect ties."""
    return scored.withColumn("score", F.expr("CAST(score AS decimal(10,9))"))


def add_model_scores(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a score column named after each model, in a single pass."""
    columns = df.columns
    for name, model in models.items():
        columns.append(name)
        df = (
            model.transform(df)
            .withColumnRenamed("score", name)
            .select([f"`{column}`" for column in columns])
        )
    return df


def score_versions(
    df: DataFrame, models: Mapping[str, Model], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per model and input row, with ``model_version``, the ``passthrough_cols`` and ``score``."""
    stacked = F.stack(
        F.lit(len(models)),
        *[expr for name in models for expr in (F.lit(name), F.col(f"`{name}`"))],
    )
    return (
        add_model_scores(df, models)
        .select(stacked.alias("model_version", "score"), *passthrough_cols)
        .select("model_version", *passthrough_cols, "score")
    )


def compute_log_losses(examples: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute each model's mean log loss on the labelled examples, with probabilities clipped away from 0 and 1."""
    structs = []
    for name in models:
        clipped = (
            f"least(greatest(`{name}`, {PROBABILITY_CLIP}), 1 - {PROBABILITY_CLIP})"
        )
        loss = F.expr(f"avg(-ln(IF(label = 1, {clipped}, 1 - {clipped}))) AS log_loss")
        structs.append(
            F.struct(F.lit(name).alias("model_version"), F.expr("count(*) AS n"), loss)
        )
    return (
        add_model_scores(filter_labelled(examples), models)
        .agg(F.array(structs).alias("rows"))
        .selectExpr("inline(rows)")
    )


def measure_quantization_effect(
    examples: DataFrame, model: Ensemble, thresholds: RiskThresholds = RiskThresholds()
) -> DataFrame:
    """Return example counts and score differences per risk level transition after int8 quantization of the network."""
    return (
        model.transform(examples)
        .withColumn(
            "score_int8",
            (F.col("p_gbdt") + model.network.quantized().probability()) / 2,
        )
        .groupBy(
            risk_level("score", thresholds).alias("risk_level"),
            risk_level("score_int8", thresholds).alias("risk_level_int8"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(abs(score - score_int8)) AS mean_abs_diff"),
            F.expr("max(abs(score - score_int8)) AS max_abs_diff"),
        )
    )
