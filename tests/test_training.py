"""Tests for model training: gradient correctness, invariance to partitioning, and predictive performance."""

from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from stayput.models import boosting, cells, histograms, queries
from stayput.models.assessment import evaluate
from stayput.models.boosting import TreeSettings, TreeTrainer, train_trees
from stayput.models.descent import NetworkTrainer, train_network, train_resumably
from stayput.models.ensemble import NetworkSettings, train_ensemble
from stayput.models.examples import deduplicate_examples
from stayput.models.forest import Forest, Tree
from stayput.models.recurrent import RecurrentNet
from stayput.models.search import SearchResult, Trial, draw_trials
from stayput.models.trees import Node
from tests import brute_force
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    create_source_df,
    read_table,
    collect_dicts,
    collect_sorted_tuples,
    write_sources,
)

FEW_TREES = TreeSettings(n_trees=3, max_depth=2)
SMALL_TREES = TreeSettings(n_trees=20, max_depth=3, max_bins=64)


def generate_examples(count, seed=0):
    """Generate examples whose label correlates with the first static feature and the last sequence step."""
    rng = np.random.default_rng(seed)
    rows = []
    for example_id, label in enumerate(rng.integers(0, 2, count).tolist()):
        sequence = rng.normal(size=(rng.integers(0, 6), 2))
        sequence[-1:, 0] += 3 * label - 1.5
        static = (rng.normal(size=3) + [2 * label, 0, 0]).round(1)
        rows.append(
            {
                "example_id": example_id,
                "x_static": static.tolist(),
                "x_seq": sequence.tolist(),
                "label": label,
            }
        )
    return rows


def flat(network):
    return np.concatenate(list(network.tensors.values()), axis=None)


def area(rows, column="score"):
    return brute_force.roc_auc(
        [(row[column], row["label"]) for row in rows if row["label"] is not None]
    )


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_epoch_update_matches_numerical_gradient(spark, cell):
    rows = generate_examples(12)
    rows += [rows[0], rows[0], {**rows[1], "label": None}, {**rows[2], "x_seq": []}]
    rng = np.random.default_rng(1)
    tensors = {
        name: rng.normal(size=param.shape)
        for name, param in RecurrentNet.initial(2, 3, cell).tensors.items()
    }
    trained = train_network(
        RecurrentNet.from_tensors(cell, tensors),
        create_source_df(spark, "model_examples", rows),
        1,
        0.5,
    )
    for name, tensor in tensors.items():
        for index, perturbation in enumerate(
            np.eye(tensor.size).reshape(-1, *tensor.shape) * 1e-6
        ):
            loss_plus, loss_minus = (
                brute_force.log_loss(
                    {**tensors, name: tensor + sign * perturbation}, rows
                )
                for sign in (1, -1)
            )
            update = trained.tensors[name].flat[index] - tensor.flat[index]
            assert update == pytest.approx(
                -0.5 * (loss_plus - loss_minus) / 2e-6, abs=1e-8
            )


def test_clipped_predictions_contribute_to_loss_but_not_gradient(spark):
    saturated_net = RecurrentNet.from_tensors(
        "lstm", {**RecurrentNet.initial(2, 3).tensors, "by": np.array([30.0])}
    )
    rows = [{**row, "label": label} for row, label in zip(generate_examples(2), (0, 1))]
    (result,) = NetworkTrainer(create_source_df(spark, "model_examples", rows)).slopes(
        [saturated_net]
    )
    assert result.loss == pytest.approx(16.118096 / 2)
    assert not np.concatenate(result.gradient, axis=None).any()


def test_network_training_is_invariant_to_replication_and_partitioning(spark):
    examples_df = create_source_df(spark, "model_examples", generate_examples(50))
    initial_net = RecurrentNet.initial(2, 4)
    replicated_df = examples_df.withColumn(
        "copy", F.expr("explode(sequence(1, 200))")
    ).repartition(7)
    assert flat(train_network(initial_net, replicated_df, 2, 0.3)) == pytest.approx(
        flat(train_network(initial_net, examples_df, 2, 0.3)), abs=1e-12
    )


def test_resumed_training_matches_uninterrupted_run(spark, tmp_path):
    rows = generate_examples(30)
    initial_net = RecurrentNet.initial(2, 4)
    trainer = NetworkTrainer(create_source_df(spark, "model_examples", rows))
    train_resumably(initial_net, trainer, str(tmp_path), epochs=1, rate=0.3)
    resumed_net, loss_curve_df = train_resumably(
        RecurrentNet.initial(2, 4, seed=9), trainer, str(tmp_path), epochs=2, rate=0.3
    )
    assert flat(resumed_net) == pytest.approx(
        flat(trainer.fit([initial_net], 2, 0.3)[0]), abs=1e-12
    )
    first, _, last = collect_sorted_tuples(loss_curve_df)
    assert first == (
        0,
        30,
        pytest.approx(brute_force.log_loss(initial_net.tensors, rows)),
    )
    assert last == (
        2,
        30,
        pytest.approx(brute_force.log_loss(resumed_net.tensors, rows)),
    )


def compute_tree_gradients(model, rows):
    """Yield each tree's nodes with per-row leaf indices, and the loss gradients and Hessians given all prior trees."""
    labels = np.array([row["label"] for row in rows])
    margins = np.full(len(rows), model.base_margin)
    for nodes in model.to_document()["trees"]:
        churn_probs = 1 / (1 + np.exp(-margins))
        leaf_ids = np.array(
            [brute_force.find_leaf_index(nodes, row["x_static"]) for row in rows]
        )
        yield nodes, leaf_ids, churn_probs - labels, churn_probs * (1 - churn_probs)
        margins += [nodes[leaf_id]["leaf_value"] for leaf_id in leaf_ids]


def test_leaf_values_match_newton_step_given_prior_trees(spark):
    rows = generate_examples(300) * 2
    rows += [{**row, "x_static": [None, 0.0, float("nan")]} for row in rows[:60]]
    model = train_trees(
        create_source_df(spark, "model_examples", rows),
        TreeSettings(n_trees=20, max_depth=4, max_leaves=7),
    )
    assert len(model.trees) == 20 and max(map(len, model.trees)) == 2 * 7 - 1
    for nodes, leaf_ids, gradient, hessian in compute_tree_gradients(model, rows):
        for leaf_id in set(leaf_ids):
            newton_step = (
                -0.1
                * gradient[leaf_ids == leaf_id].sum()
                / (hessian[leaf_ids == leaf_id].sum() + 1)
            )
            assert nodes[leaf_id]["leaf_value"] == pytest.approx(newton_step, abs=1e-6)


def test_stump_splits_match_exhaustive_search(spark):
    rows = generate_examples(200)
    inputs = np.array([row["x_static"] for row in rows])
    split_masks = [
        values <= threshold
        for values in inputs.T
        for threshold in set(values)
        if 20 <= (values <= threshold).sum() <= 180
    ]
    model = train_trees(
        create_source_df(spark, "model_examples", rows),
        TreeSettings(n_trees=5, max_depth=1, learning_rate=1.0),
    )
    for _, leaf_ids, gradient, hessian in compute_tree_gradients(model, rows):
        chosen_gain, *candidate_gains = (
            sum(
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)
                for mask in (left_mask, ~left_mask)
            )
            for left_mask in [leaf_ids == 1, *split_masks]
        )
        assert chosen_gain == pytest.approx(max(candidate_gains))


def test_batched_tree_training_across_partitions_matches_individual_fits(
    spark, monkeypatch
):
    examples_df = create_source_df(spark, "model_examples", generate_examples(300))
    trials = [
        FEW_TREES,
        TreeSettings(n_trees=2, max_depth=4, learning_rate=0.3),
        TreeSettings(min_leaf_rows=200),
    ]
    individual_fits = list(map(TreeTrainer(examples_df).fit, trials))
    monkeypatch.setattr("stayput.models.examples.MAX_ROWS_PER_TASK", 30)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    assert TreeTrainer(examples_df).fit_all(trials) == individual_fits


def test_deduplication_task_count_scales_with_row_count(spark, monkeypatch):
    edge_cases_expr = "array(0D, -0D, double('NaN'), NULL, 1D)[int(id % 5)]"
    static_expr = (
        f"IF(id % 3 = 0, array(7D, 7D), array(double(id % 101), {edge_cases_expr}))"
    )
    examples_df = spark.range(0, 3000, 1, 3).selectExpr(
        f"{static_expr} AS x_static", "int(id % 2) AS label"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def collect_deduplicated():
        return (
            deduplicate_examples(examples_df, "x_static", 3000, 1000)
            .select("*", F.spark_partition_id())
            .collect()
        )

    low_parallelism_rows = collect_deduplicated()
    monkeypatch.setattr("stayput.session.ROWS_PER_TASK", 150)
    sc.setLocalProperty("spark.jobGroup.id", "weighting")
    try:
        high_parallelism_rows = collect_deduplicated()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(map(repr, high_parallelism_rows)) == list(
        map(repr, low_parallelism_rows)
    )
    assert sum(row.weight for row in high_parallelism_rows) == 3000

    stage_ids = sorted(
        max(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("weighting")
    )
    _, *agg_task_counts, _ = [
        tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
    ]
    assert min(agg_task_counts) >= 3000 / 150


@pytest.mark.parametrize("missing_left", [True, False])
def test_block_histograms_match_row_wise_sums(missing_left):
    rng, n_rows = np.random.default_rng(0), 50_000
    dense = rng.choice([0, 1, 2, np.nan], n_rows)
    sparse = rng.choice([0, 1, np.nan], n_rows, p=[0.8, 0.1, 0.1])
    labels = rng.integers(0, 2, n_rows)
    weights = rng.integers(1, 4, n_rows).astype(float)
    table = pa.table(
        {
            "x_static": np.column_stack([dense, sparse]).tolist(),
            "label": labels,
            "weight": weights,
        }
    )
    bins = histograms.Bins.around([[0, 1, 2], [0, 1]])
    blocks = list(histograms.binned(bins, [0.0], table.to_batches(10_000)))
    assert sum(map(len, blocks)) == 2

    tree = bins.coded(
        Tree.of(
            [
                Node(0, 0.5, missing_left, 1, 2),
                Node(leaf_value=0.0),
                Node(leaf_value=0.0),
            ]
        )
    )
    (result,) = histograms.histograms(
        bins, [histograms.BoostingState([], [tree])], blocks
    )
    leaf_ids = np.where(np.isnan(dense), not missing_left, dense > 0.5).astype(int)
    expected = np.zeros((3, 2, 7))
    for histogram, statistic in zip(
        expected, [(0.5 - labels) * weights, 0.25 * weights, weights]
    ):
        for bin_offset, values in zip(bins.first, [dense, sparse]):
            np.add.at(
                histogram,
                (leaf_ids, bin_offset + np.nan_to_num(values + 1).astype(int)),
                statistic,
            )
    assert (
        np.frombuffer(result["sums"][0].as_py()).tolist() == expected.ravel().tolist()
    )


def test_trees_outperform_mllib_on_imbalanced_holdout(spark):
    train_df, holdout_df = (
        create_source_df(spark, "model_examples", generate_examples(2000, seed))
        .filter("label = 0 OR example_id % 20 = 0")
        .withColumn("features", array_to_vector(F.col("x_static")))
        for seed in (1, 2)
    )
    mllib_model = GBTClassifier(
        maxIter=3, maxDepth=2, maxBins=255, minInstancesPerNode=20
    ).fit(train_df)
    scored_df = mllib_model.transform(
        train_trees(train_df, FEW_TREES).transform(holdout_df)
    )
    labels, *scores = np.array(
        scored_df.select(
            "label", "score", vector_to_array(F.col("probability"))[1]
        ).collect()
    ).T
    loss, mllib_loss = (
        -np.log(np.where(labels, score, 1 - score)).mean() for score in scores
    )
    assert loss < mllib_loss and scores[0].mean() == pytest.approx(
        labels.mean(), abs=0.015
    )


def test_trees_learn_from_missingness_alone(spark):
    values = [None, -1.0, 0.0, 1e308] * 30
    examples_df = create_source_df(
        spark,
        "model_examples",
        [{"x_static": [None, x], "label": int(x is None)} for x in values],
    )
    scored_df = train_trees(examples_df, FEW_TREES).transform(examples_df)
    (_, retained_score), (_, churned_score) = collect_sorted_tuples(
        scored_df.select("label", "score").distinct()
    )
    assert retained_score < 0.25 < churned_score


def test_trees_learn_missing_value_direction_and_respect_min_leaf_size(spark):
    values = [None, float("nan"), 1.0, 2.0, 3.0]
    rows = [
        {"x_static": [x, n % 7], "label": int(x not in (1.0, 2.0))}
        for n, x in enumerate(values * 30)
    ]
    examples_df = create_source_df(spark, "model_examples", rows)
    model = train_trees(examples_df, replace(FEW_TREES, max_depth=4))
    assert model.trees[0][0][:3] == (0, 2.5, False)
    assert model.feature_means[0] == 2.0
    assert (
        train_trees(examples_df.repartition(5), replace(FEW_TREES, max_depth=4)).trees
        == model.trees
    )
    for nodes in model.to_document()["trees"]:
        assert (
            min(
                Counter(
                    brute_force.find_leaf_index(nodes, row["x_static"]) for row in rows
                ).values()
            )
            >= 20
        )


def test_both_ensemble_components_generalize_to_holdout(spark):
    train_df, holdout_df = (
        create_source_df(spark, "model_examples", generate_examples(400, seed))
        for seed in (1, 2)
    )
    model = train_ensemble(
        train_df, FEW_TREES, NetworkSettings(hidden_size=4, epochs=8, rate=3.0)
    )
    scored = collect_dicts(model.transform(holdout_df))
    assert area(scored, "p_gbdt") > 0.85 and area(scored, "p_lstm") > 0.85
    assert evaluate(
        model, holdout_df, ["example_id"], k=5
    ).first().roc_auc == pytest.approx(area(scored))


def test_ensemble_remains_untrained_without_labels(spark):
    examples_df = create_source_df(
        spark,
        "model_examples",
        [{**row, "label": None} for row in generate_examples(5)],
    )
    model = train_ensemble(examples_df, FEW_TREES)
    assert flat(model.network).tolist() == flat(RecurrentNet.initial(2, 16)).tolist()
    assert collect_sorted_tuples(model.transform(examples_df), "p_gbdt") == [(0.5,)] * 5


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_shared_prefixes_are_computed_once_without_changing_gradient(monkeypatch, cell):
    rng = np.random.default_rng(0)
    cell_impl = cells.CELLS[cell]
    sequences = [
        (rng.random((length, 2)) < 0.15).astype(float).tolist()
        for length in [0, 1, 3, 6, 6, 6] * 50
    ]
    sequences.sort()
    labels = rng.integers(0, 2, len(sequences))
    counts = rng.integers(1, 4, len(sequences)).astype(float)
    weights = RecurrentNet.initial(2, 3, cell).weights
    original_forward = cell_impl.forward
    batch_sizes = []

    def compute_loss_and_gradient(row_slice):
        batch = cells.unpack_sequences(
            pa.array(sequences[row_slice], pa.list_(pa.list_(pa.float64()))), 2
        )
        loss, gradient = cells.loss_and_gradient(
            cell_impl, weights, batch, labels[row_slice], counts[row_slice]
        )
        return np.concatenate([loss, *gradient], axis=None)

    def forward_spy(recurrent_weights, input_projection, state):
        batch_sizes.append(len(state[0]))
        return original_forward(recurrent_weights, input_projection, state)

    row_wise_sum = sum(
        compute_loss_and_gradient(slice(i, i + 1)) for i in range(len(sequences))
    )
    monkeypatch.setattr(cell_impl, "forward", forward_spy)
    assert compute_loss_and_gradient(slice(None)) == pytest.approx(
        row_wise_sum, rel=1e-10, abs=1e-13
    )
    assert sum(batch_sizes) < sum(map(len, sequences)) / 3


def test_sequences_are_partitioned_by_shared_prefix(spark, monkeypatch):
    bits_expr = "transform(sequence(12, 0), place -> array(double(getbit(id, place))))"
    examples_df = spark.range(1 << 13).selectExpr(
        f"{bits_expr} AS x_seq", "int(id % 2) AS label"
    )
    monkeypatch.setattr("stayput.models.examples.MAX_ROWS_PER_TASK", 1 << 10)
    rows = (
        NetworkTrainer(examples_df)
        ._rows.select(F.spark_partition_id(), "x_seq", "weight")
        .collect()
    )
    assert (
        len({str(sequence) for _, sequence, _ in rows})
        == sum(weight for _, _, weight in rows)
        == 1 << 13
    )
    assert len(
        {(partition_id, str(sequence[:9])) for partition_id, sequence, _ in rows}
    ) < 1.2 * (1 << 9)
    assert max(Counter(partition_id for partition_id, _, _ in rows).values()) <= 1.5 * (
        1 << 10
    )


def test_trainer_reads_labelled_sequences_once_and_validates_unlabelled(spark):
    rows = generate_examples(40)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("array<array<double>>")
    def count_reads(sequence):
        read_count.add(1)
        return sequence

    trainer = NetworkTrainer(
        create_source_df(spark, "model_examples", rows).withColumn(
            "x_seq", count_reads("x_seq")
        )
    )
    assert (trainer.n_rows, trainer.input_size, read_count.value) == (40, 2, 40)
    with pytest.raises(ValueError, match="one width"):
        NetworkTrainer(
            create_source_df(
                spark,
                "model_examples",
                [*rows, {**rows[0], "label": None, "x_seq": [[1.0]]}],
            )
        )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"label": 2}, "labels must be 0 or 1"),
        ({"x_static": [1.0]}, "x_static"),
        ({"x_seq": [[1.0]]}, "one width"),
    ],
)
def test_rejects_invalid_examples(spark, change, message):
    rows = generate_examples(10)
    with pytest.raises(Exception, match=message):
        train_ensemble(
            create_source_df(spark, "model_examples", [*rows, {**rows[0], **change}]),
            FEW_TREES,
        )


def test_trials_are_distinct_in_range_and_reproducible():
    trials = draw_trials(300, seed=7)
    assert len({trial[1:4] for trial in trials}) == 300
    assert {trial.max_depth for trial in trials} == set(range(2, 7))
    assert {trial.lstm_hidden for trial in trials} == set(range(4, 33))
    assert all(0.01 <= trial.learning_rate <= 0.3 for trial in trials)
    assert draw_trials(5, seed=7) == trials[:5] != draw_trials(5, seed=8)


@pytest.mark.parametrize(("areas", "best"), [([0.6, 0.8, 0.8], 1), ([None, None], 0)])
def test_best_trial_ties_resolve_to_earliest(areas, best):
    assert (
        SearchResult(
            [Trial(n, 2, 0.1, 4, roc_auc) for n, roc_auc in enumerate(areas)], []
        ).best.trial
        == best
    )


@pytest.mark.parametrize(
    ("query", "cell"), [(queries.lstm_train, "lstm"), (queries.gru_train, "gru")]
)
def test_training_reduces_loss_on_sample_data(spark, query, cell):
    data_dir = get_data_dir("sf0.001")
    (registry_row,) = [
        row
        for row in read_table(data_dir, "model_registry")
        if row["model_version"] == "lab-init"
    ]
    initial_tensors = brute_force.parse_tensors(registry_row[cell])
    examples = read_table(data_dir, "model_examples")
    trained_tensors = {
        name: np.reshape([weight for *_, weight in rows], initial_tensors[name].shape)
        for name, rows in groupby(
            collect_sorted_tuples(query(spark, data_dir)), key=lambda row: row[0]
        )
    }
    assert brute_force.log_loss(trained_tensors, examples) < brute_force.log_loss(
        initial_tensors, examples
    )


def test_resumed_training_loss_decreases_on_sample_data(spark):
    epochs, _, losses = zip(
        *collect_sorted_tuples(
            queries.lstm_train_resume(spark, get_data_dir("sf0.001"))
        )
    )
    assert epochs == (0, 1, 2, 3) and (np.diff(losses) < 0).all()


def test_trees_generalize_out_of_time_on_sample_data(spark):
    examples = read_table(get_data_dir("sf0.01"), "model_examples")
    feature_dates = {
        row["example_id"]: str(row["feature_date"] or "") for row in examples
    }
    scored = collect_dicts(queries.gbdt_train(spark, get_data_dir("sf0.01")))
    assert len(scored) == len(feature_dates)
    for row in scored:
        assert row["in_train"] == (
            row["label"] is not None
            and "" < feature_dates[row["example_id"]] < "2025-04-28"
        )
    assert (
        area(
            [row for row in scored if feature_dates[row["example_id"]] >= "2025-05-05"]
        )
        >= 0.78
    )


def test_ensemble_meets_auc_target_on_sample_data(spark):
    assert (
        area(
            collect_dicts(
                queries.ensemble_train(spark, get_data_dir("sf0.01"), SMALL_TREES)
            )
        )
        >= 0.78
    )


def test_hyperparameter_search_meets_auc_target_on_sample_data(spark):
    trials = collect_dicts(
        queries.ensemble_finetune(
            spark, get_data_dir("sf0.01"), n_trials=2, trees=SMALL_TREES
        )
    )
    assert [trial["roc_auc"] for trial in trials if trial["is_best"]] == [
        max(trial["roc_auc"] for trial in trials)
    ]
    assert len(trials) == 2 and max(trial["roc_auc"] for trial in trials) >= 0.78


def test_monthly_retraining_meets_auc_target_on_sample_data(spark):
    examples = read_table(get_data_dir("sf0.01"), "model_examples")
    labelled_rows = [
        row for row in examples if None not in (row["label"], row["feature_date"])
    ]
    scored = collect_dicts(
        queries.monthly_retrain_backtest(spark, get_data_dir("sf0.01"), SMALL_TREES)
    )
    months = {(row["month_start"], row["n_train"]) for row in scored}
    assert len(months) == 3
    for month, n_train in months:
        assert n_train == sum(
            (month - row["feature_date"]).days > 7 for row in labelled_rows
        )
        assert area([row for row in scored if row["month_start"] == month]) >= 0.75


def test_behavior_features_improve_auc_on_sample_data(spark, tmp_path):
    scored = collect_dicts(
        queries.behavior_feature_ablation(
            spark, get_data_dir("sf0.01"), SMALL_TREES, f"{tmp_path}/report"
        )
    )
    assert area(scored, "score_all") > max(0.7, area(scored, "score_without_logs"))
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report").filter("pr_auc > 0"),
        "feature_set",
        "roc_auc",
    ) == [
        (name, pytest.approx(area(scored, name)))
        for name in ("score_all", "score_without_logs")
    ]


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        {**row, "feature_date": date(2025, 4, 26 + row["example_id"] % 3)}
        for row in generate_examples(300)
    ]
    flipped_rows = [
        {**row, "label": 1 - row["label"]} if row["feature_date"].day == 28 else row
        for row in rows[::-1]
    ]
    original_df, flipped_df = (
        queries.gbdt_train(
            spark,
            write_sources(spark, tmp_path / name, model_examples=examples).folder,
            FEW_TREES,
        )
        for name, examples in (("as given", rows), ("flipped", flipped_rows))
    )
    assert collect_sorted_tuples(
        original_df, "example_id", "score"
    ) == collect_sorted_tuples(flipped_df, "example_id", "score")


def test_converged_network_is_calibrated_on_imbalanced_labels(spark):
    label_counts_by_value = {0.0: (980, 20), 1.0: (20, 60)}
    rows = [
        {"x_seq": [[0.0], [value]], "label": label}
        for value, counts in label_counts_by_value.items()
        for label, count in enumerate(counts)
        for _ in range(count)
    ]
    tensors = (
        NetworkTrainer(create_source_df(spark, "model_examples", rows))
        .converge(RecurrentNet.initial(1, 4), 200)
        .tensors
    )
    inactive_prob, active_prob = (
        brute_force.network_probability(tensors, [[0.0], [value]])
        for value in label_counts_by_value
    )
    assert inactive_prob == pytest.approx(
        0.02, abs=0.01
    ) and active_prob == pytest.approx(0.75, abs=0.1)


def test_columnar_scoring_of_large_batch_matches_row_wise_scoring(monkeypatch):
    leaves = [Node(leaf_value=value) for value in (-1.0, 0.5, 2.0)]
    trees = [[Node(0, 0.0, True, 1, 2), Node(1, 0.5, False, 3, 4), *leaves], leaves[:1]]
    forest = Forest(list(map(Tree.of, trees)), -2.0, np.zeros(2))
    values = [None, np.nan, np.inf, -np.inf, *np.arange(-2, 2, 0.25)]
    inputs = pa.array(
        [[first, second] for first in values for second in values],
        pa.list_(pa.float64()),
    )
    row_wise_probs = [
        forest.probabilities(inputs[i : i + 1]).item() for i in range(len(inputs))
    ]
    monkeypatch.setattr(Tree, "step", None)
    assert forest.probabilities(inputs).ravel().tolist() == row_wise_probs
