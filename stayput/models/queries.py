"""Queries that score, train and compare models using the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput import settings
from stayput.evaluation import approximate, metrics
from stayput.features import snapshots
from stayput.features.labels import HORIZON_DAYS
from stayput.features.queries import split_snapshots, weekly_snapshots
from stayput.models import assessment, backtests
from stayput.models.boosting import TreeSettings, train_trees
from stayput.models.descent import NetworkTrainer, train_network, train_resumably
from stayput.models.ensemble import Ensemble, train_ensemble
from stayput.models.examples import filter_labelled
from stayput.models.registry import (
    ModelRegistry,
    load_trees,
    model_from_table,
    models_from_table,
    save_trees,
)
from stayput.models.search import search
from stayput.session import new_scratch_path, spread
from stayput.sources.catalog import Sources

SCORE_QUANTILES = (0.5, 0.7, 0.8, 0.9, 0.95, 0.99)
LAB_MODELS = (settings.UNTRAINED_LAB_MODEL, settings.LAB_MODEL)


def gbdt_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each example's churn probability with the stored boosted trees."""
    examples, model = _load_lab_examples_and_model(spark, sf_dir)
    return model.trees.transform(examples).select("example_id", "score")


def lstm_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each example's churn probability with the stored LSTM."""
    examples, model = _load_lab_examples_and_model(spark, sf_dir)
    return model.network.transform(examples).select("example_id", "score")


def gru_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each example's churn probability with the stored GRU."""
    examples, model = _load_lab_examples_and_model(spark, sf_dir, cell="gru")
    return model.network.transform(examples).select("example_id", "score")


def ensemble_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each example's GBDT and LSTM probabilities and their mean."""
    examples, model = _load_lab_examples_and_model(spark, sf_dir)
    return model.transform(examples).select("example_id", "p_gbdt", "p_lstm", "score")


def lstm_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the training log loss of the stored untrained and trained LSTMs."""
    sources = Sources(spark, sf_dir)
    models = models_from_table(sources.model_registry, LAB_MODELS)
    networks = {version: model.network for version, model in models.items()}
    return assessment.compute_log_losses(spread(sources.model_examples), networks)


def ensemble_evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC-AUC, average precision and precision at 10 for the stored ensemble."""
    examples, model = _load_lab_examples_and_model(spark, sf_dir)
    return assessment.evaluate(model, examples, ["example_id"])


def roc_pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the stored ensemble's ROC and precision-recall curves, with one point per distinct score."""
    return metrics.curve_points(_score_labelled_examples(spark, sf_dir))


def ranking_metrics_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the stored ensemble's ROC-AUC and average precision from a histogram, with guaranteed error bounds."""
    return approximate.estimate_areas(_score_labelled_examples(spark, sf_dir))


def score_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the stored ensemble's score quantiles, for setting thresholds by the fraction of examples flagged."""
    return approximate.estimate_quantiles(
        ensemble_score(spark, sf_dir), SCORE_QUANTILES
    )


def int8_score_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how quantizing the stored LSTM's weights to int8 would change scores and risk levels."""
    return assessment.measure_quantization_effect(
        *_load_lab_examples_and_model(spark, sf_dir)
    )


def model_save_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish two model versions to one registry directory, reload them and score the examples with each."""
    sources = Sources(spark, sf_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    for version, model in models_from_table(sources.model_registry, LAB_MODELS).items():
        registry.publish(version, model)
    loaded_models = {version: registry.load(version) for version in registry.versions()}
    return assessment.score_versions(
        spread(sources.model_examples), loaded_models, ["example_id"]
    )


def gbdt_train(
    spark: SparkSession, sf_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train trees on examples labelled before the validation period, save and reload them, and score all examples."""
    before_validation = (
        f"feature_date + {HORIZON_DAYS} < DATE '{settings.VALIDATION_START}'"
    )
    in_train = F.expr(f"coalesce(label IS NOT NULL AND {before_validation}, false)")
    examples = Sources(spark, sf_dir).model_examples
    path = new_scratch_path(spark, "trees")
    save_trees(
        spark,
        train_trees(
            examples.withColumn("label", F.when(in_train, F.col("label"))), trees
        ),
        path,
    )
    scored_df = load_trees(spark, path).transform(examples)
    return scored_df.select("example_id", in_train.alias("in_train"), "label", "score")


def lstm_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five steps of full-batch gradient descent on the stored untrained LSTM and return its weights."""
    examples, model = _load_lab_examples_and_model(
        spark, sf_dir, settings.UNTRAINED_LAB_MODEL
    )
    return train_network(model.network, examples).to_frame(spark)


def gru_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five steps of full-batch gradient descent on the stored untrained GRU and return its weights."""
    examples, model = _load_lab_examples_and_model(
        spark, sf_dir, settings.UNTRAINED_LAB_MODEL, "gru"
    )
    return train_network(model.network, examples).to_frame(spark)


def lstm_train_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the stored LSTM for two more epochs, stop, resume for a third, and return the loss curve."""
    examples, model = _load_lab_examples_and_model(spark, sf_dir)
    trainer = NetworkTrainer(examples)
    path = new_scratch_path(spark, "lstm-training")
    train_resumably(model.network, trainer, path, epochs=2, rate=0.05)
    _, loss_curve = train_resumably(model.network, trainer, path, epochs=3, rate=0.05)
    return loss_curve


def ensemble_train(
    spark: SparkSession, sf_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Train an ensemble on the labelled examples, publish and reload it, and score all examples."""
    examples, untrained = _load_lab_examples_and_model(
        spark, sf_dir, settings.UNTRAINED_LAB_MODEL
    )
    registry = ModelRegistry(spark, new_scratch_path(spark, "models"))
    model = train_ensemble(
        examples,
        trees,
        feature_names=untrained.trees.feature_names,
        start=untrained.network,
    )
    registry.publish("trained", model)
    return (
        registry.load("trained")
        .transform(examples)
        .select("example_id", "label", "p_gbdt", "p_lstm", "score")
    )


def ensemble_finetune(
    spark: SparkSession,
    sf_dir: str,
    n_trials: int = 5,
    seed: int = 0,
    trees: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Search over tree depth, tree learning rate and LSTM hidden size, and return all trials with the best flagged."""
    examples = Sources(spark, sf_dir).model_examples
    return search(examples, n_trials=n_trials, seed=seed, tree_settings=trees).to_frame(
        spark
    )


def monthly_retrain_backtest(
    spark: SparkSession, sf_dir: str, trees: TreeSettings = TreeSettings()
) -> DataFrame:
    """Score each backtest month's labelled examples with trees trained on the data available before that month."""
    scored_df = backtests.retrain_monthly(
        Sources(spark, sf_dir).model_examples, settings.BACKTEST_MONTHS, trees
    )
    return scored_df.select("example_id", "month_start", "n_train", "label", "score")


def challenger_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the champion and challenger models by month over all labelled history."""
    versions = (settings.CHAMPION_MODEL, settings.CHALLENGER_MODEL)
    models = models_from_table(Sources(spark, sf_dir).model_registry, versions)
    return backtests.compare_by_month(
        weekly_snapshots(spark, sf_dir, snapshots.MODEL_FEATURES), models
    )


def behavior_feature_ablation(
    spark: SparkSession,
    sf_dir: str,
    trees: TreeSettings = TreeSettings(),
    report_path: str | None = None,
) -> DataFrame:
    """Score held-out snapshots using trees trained with and without the behaviour features.

    Write both models' ROC-AUC and average precision as Parquet to a new directory: ``report_path`` or a scratch path.
    """
    feature_sets = {
        "score_all": snapshots.get_feature_names(snapshots.STATIC_FEATURES),
        "score_without_logs": snapshots.get_feature_names(
            (*snapshots.PAYMENT_FEATURES, *snapshots.PLAN_FEATURES)
        ),
    }
    snapshots_df = split_snapshots(spark, sf_dir, snapshots.STATIC_FEATURES)
    scored_df, metrics_df = backtests.compare_feature_sets(
        snapshots_df, feature_sets, trees
    )
    metrics_df.write.parquet(report_path or new_scratch_path(spark, "ablation-report"))
    return scored_df


def _load_lab_examples_and_model(
    spark: SparkSession,
    sf_dir: str,
    version: str = settings.LAB_MODEL,
    cell: str = "lstm",
) -> tuple[DataFrame, Ensemble]:
    sources = Sources(spark, sf_dir)
    return spread(sources.model_examples), model_from_table(
        sources.model_registry, version, cell
    )


def _score_labelled_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    examples, model = _load_lab_examples_and_model(spark, sf_dir)
    return assessment.round_scores(model.transform(filter_labelled(examples)))
