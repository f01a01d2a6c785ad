"""Row-by-row reference implementations of the models and metrics, used to verify the Spark jobs."""

import math
from collections.abc import Mapping, Sequence
from statistics import fmean

import numpy as np


def logistic(value):
    return np.exp(-np.logaddexp(0, -value))


def parse_tensors(records) -> dict[str, np.ndarray]:
    return {
        record["name"]: np.reshape(record["weights"], record["shape"])
        for record in records
    }


def tree_probability(model: Mapping, features: Sequence[float | None]) -> float:
    margin = model["base_margin"]
    for nodes in model["trees"]:
        margin += nodes[find_leaf_index(nodes, features)]["leaf_value"]
    return float(logistic(margin))


def find_leaf_index(nodes: Sequence[Mapping], features: Sequence[float | None]) -> int:
    node_index = 0
    while (node := nodes[node_index])["feature"] is not None:
        value = features[node["feature"]]
        go_left = (
            node["missing_left"]
            if value is None or math.isnan(value)
            else float(value) <= node["threshold"]
        )
        node_index = node["left_node"] if go_left else node["right_node"]
    return node_index


def network_probability(
    tensors: Mapping[str, np.ndarray], sequence: Sequence[Sequence[float]]
) -> float:
    def affine(gate, inputs, state):
        return (
            np.hstack([tensors["W" + gate], tensors["U" + gate]]).dot([*inputs, *state])
            + tensors["b" + gate]
        )

    hidden_state = cell_state = np.zeros(tensors["Wy"].size)
    for inputs in sequence:
        if "Wz" in tensors:
            forget_gate, reset_gate = (
                logistic(affine(gate, inputs, hidden_state)) for gate in "zr"
            )
            hidden_state = forget_gate * hidden_state + (1 - forget_gate) * np.tanh(
                affine("n", inputs, reset_gate * hidden_state)
            )
        else:
            forget_gate, input_gate, output_gate = (
                logistic(affine(gate, inputs, hidden_state)) for gate in "fio"
            )
            cell_state = forget_gate * cell_state + input_gate * np.tanh(
                affine("c", inputs, hidden_state)
            )
            hidden_state = output_gate * np.tanh(cell_state)
    return logistic(tensors["Wy"].dot(hidden_state) + tensors["by"]).item()


def ensemble_probability(
    model: Mapping, features: Sequence[float | None], sequence: Sequence
) -> float:
    return (
        tree_probability(model, features)
        + network_probability(parse_tensors(model["lstm"]), sequence)
    ) / 2


def log_loss(tensors: Mapping[str, np.ndarray], examples: Sequence[Mapping]) -> float:
    losses = []
    for example in examples:
        if example["label"] is not None:
            p = min(max(network_probability(tensors, example["x_seq"]), 1e-7), 1 - 1e-7)
            losses.append(-math.log(p if example["label"] else 1 - p))
    return fmean(losses)


def roc_auc(scores_and_labels: Sequence[tuple]) -> float | None:
    """Compute ROC AUC from ``(score, label)`` rows by comparing every positive with every negative."""
    positives, negatives = (
        np.array(
            [float(score) for score, label in scores_and_labels if label == target]
        )
        for target in (1, 0)
    )
    if not positives.size or not negatives.size:
        return None
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def average_precision(scores_and_labels: Sequence[tuple]) -> float | None:
    scores = np.array([float(score) for score, _ in scores_and_labels])
    labels = np.array([label for _, label in scores_and_labels])
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return fmean(precisions) if precisions else None


def ranking_metrics(rows: Sequence[tuple], k: int = 10) -> tuple:
    """Return row count, positive count, ROC AUC, average precision and precision@k for ``(score, key, label)`` rows."""
    scores_and_labels = [(score, label) for score, _, label in rows]
    top_k_labels = [label for *_, label in sorted(rows, reverse=True)[:k]]
    return (
        len(rows),
        sum(row[2] for row in rows),
        roc_auc(scores_and_labels),
        average_precision(scores_and_labels),
        fmean(top_k_labels),
    )


def recommendation(
    rules: Sequence[Mapping], rule_set: str, row: Mapping
) -> tuple[str, str | None]:
    """Return the action type and coupon ID of the first rule that matches a scored row."""
    for rule in sorted(rules, key=lambda rule: (rule["priority"], rule["rule_id"])):
        is_applicable = rule["rule_set"] == rule_set and all(
            rule[key] in (None, row[key]) for key in ("risk_level", "prod_id")
        )
        visits = row["cancel_page_visit_14d"]
        if (
            is_applicable
            and row["score"] >= (rule["min_score"] or 0)
            and visits >= (rule["min_cancel_visits"] or 0)
        ):
            return rule["action_type"], rule["coupon_id"]
    return "none", None
