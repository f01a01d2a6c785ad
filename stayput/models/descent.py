"""Full-batch gradient descent for recurrent networks.

The loss is a mean over rows, so its gradient is a sum that Spark can distribute. In each epoch, every task
sums the gradient over its partition, an aggregation merges the partial sums, and the weights are updated once.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.models import cells
from stayput.models.examples import filter_labelled, deduplicate_sequences
from stayput.models.recurrent import RecurrentNet
from stayput.session import checkpoint_rows, create_small_df
from stayput.sources.files import Folder

DEFAULT_EPOCHS = 5
DEFAULT_RATE = 0.01

_MIN_ROWS_PER_TASK = 2_000

# Stop early once the relative loss improvement over _PATIENCE epochs falls below _LEVEL.
_PATIENCE, _LEVEL = 6, 0.005
_FIRST_STEP, _PRIOR_PRECISION = 0.03, 1.0


class LossGradient(NamedTuple):
    """The mean log loss and its gradient for a given set of weights."""

    loss: float | None
    gradient: cells.Weights


def train_network(
    network: RecurrentNet,
    examples: DataFrame,
    epochs: int = DEFAULT_EPOCHS,
    rate: float = DEFAULT_RATE,
) -> RecurrentNet:
    """Train on the ``x_seq`` column of the labelled examples, starting from the network's current weights."""
    return NetworkTrainer(examples).fit([network], epochs, rate)[0]


def train_resumably(
    network: RecurrentNet,
    trainer: "NetworkTrainer",
    path: str,
    epochs: int,
    rate: float = DEFAULT_RATE,
) -> tuple[RecurrentNet, DataFrame]:
    """Train for ``epochs`` in total, checkpointing each epoch to ``path`` and resuming from the latest checkpoint.

    Returns the trained network and the loss curve (``epoch, n, log_loss``), which starts at epoch 0.
    """
    checkpoint_dir = Folder(trainer.spark, path)
    loss_curve = []
    result = None
    for epoch in range(epochs + 1):
        filename = f"epoch-{epoch:06d}.json"
        if checkpoint_dir.exists(filename):
            state = checkpoint_dir.read_json(filename)
            network = RecurrentNet.from_document(state["network"])
        else:
            if epoch:
                network = _apply_gradient_step(
                    network, result or trainer.slopes([network])[0], rate
                )
            (result,) = trainer.slopes([network])
            state = {
                "epoch": epoch,
                "n": trainer.n_rows,
                "log_loss": result.loss,
                "network": network.to_document(),
            }
            checkpoint_dir.write_json(filename, state)
        loss_curve.append((epoch, state["n"], state["log_loss"]))
    return network, create_small_df(
        trainer.spark, loss_curve, "epoch int, n bigint, log_loss double"
    )


class NetworkTrainer:
    """Validates, deduplicates and checkpoints the labelled examples once for reuse across epochs and networks."""

    def __init__(self, examples: DataFrame):
        self.spark = examples.sparkSession
        self.n_rows = examples.filter("label IS NOT NULL").count()
        self._rows = checkpoint_rows(
            deduplicate_sequences(
                filter_labelled(examples), self.n_rows, _MIN_ROWS_PER_TASK
            )
        )

        # Reuse the deduplicated rows so the labelled sequences are read from the source only once.
        sequences_df = self._rows.select("x_seq").union(
            examples.filter("label IS NULL").select("x_seq")
        )
        widths = "transform(x_seq, step -> size(step))"
        min_width, max_width = sequences_df.selectExpr(
            f"min(array_min({widths}))", f"max(array_max({widths}))"
        ).first()
        if min_width != max_width:
            raise ValueError(
                f"the steps of x_seq must have one width, found {min_width} and {max_width}"
            )
        self.input_size: int = max_width or 1

    def fit(
        self, networks: Sequence[RecurrentNet], epochs: int, rate: float
    ) -> list[RecurrentNet]:
        """Train the networks independently. They share one pass over the data per epoch."""
        for _ in range(epochs):
            networks = [
                _apply_gradient_step(net, result, rate)
                for net, result in zip(networks, self.slopes(networks))
            ]
        return list(networks)

    def converge(self, network: RecurrentNet, max_epochs: int) -> RecurrentNet:
        """Initialize the output bias from the base rate and train until the loss plateaus or ``max_epochs`` is reached.

        Plain gradient descent would need thousands of passes on imbalanced labels, so this uses Rprop (Riedmiller and
        Braun, 1993): each weight has its own step size, which grows while its gradient keeps the same sign.
        A Gaussian prior (L2 regularization) limits overfitting.
        """
        positives = self._rows.selectExpr("coalesce(sum(label * weight), 0)").first()[0]
        log_odds = math.log((positives + 0.5) / (self.n_rows - positives + 0.5))
        weights = best_weights = network.weights._replace(by=np.array([log_odds]))
        decay = [
            _PRIOR_PRECISION / max(self.n_rows, 1) * (name != "by")
            for name in weights._fields
        ]
        steps, signs = (
            [np.full_like(tensor, initial) for tensor in weights]
            for initial in (_FIRST_STEP, 0)
        )
        best_losses = [math.inf] * _PATIENCE
        for _ in range(max_epochs if self.n_rows else 0):
            (result,) = self.slopes([RecurrentNet(network.cell, weights)])
            loss = result.loss + sum(
                l2 * np.square(tensor).sum() / 2 for l2, tensor in zip(decay, weights)
            )
            best_weights = weights if loss < best_losses[-1] else best_weights
            best_losses.append(min(loss, best_losses[-1]))
            if best_losses[-1] > (1 - _LEVEL) * best_losses[-1 - _PATIENCE]:
                break
            for step, sign, l2, tensor, grad in zip(
                steps, signs, decay, weights, result.gradient
            ):
                new_sign = np.sign(grad + l2 * tensor)
                step *= np.select(
                    [new_sign * sign > 0, new_sign * sign < 0], [1.2, 0.5], 1
                )
                sign[:] = np.where(new_sign * sign < 0, 0, new_sign)
            weights = cells.Weights(
                *[
                    tensor - step * sign
                    for tensor, step, sign in zip(weights, steps, signs)
                ]
            )
        return RecurrentNet(network.cell, best_weights)

    def slopes(self, networks: Sequence[RecurrentNet]) -> list[LossGradient]:
        """Compute each network's mean loss and gradient. With no rows, the loss is ``None`` and the gradient zero."""
        if not self.n_rows:
            return [
                LossGradient(None, cells.Weights(*map(np.zeros_like, net.weights)))
                for net in networks
            ]
        network_params = [
            (cells.CELLS[net.cell], net.weights, net.input_size) for net in networks
        ]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                labels = batch["label"].to_numpy()
                counts = batch["weight"].to_numpy()
                parts = []
                for cell, weights, width in network_params:
                    sequences = cells.unpack_sequences(batch["x_seq"], width)
                    loss, gradient = cells.loss_and_gradient(
                        cell, weights, sequences, labels, counts
                    )
                    parts += [loss, *gradient]
                sums = np.concatenate(parts, axis=None)
                total = sums if total is None else total + sums
            if total is not None:
                yield pa.record_batch(
                    {"position": np.arange(len(total)), "value": total}
                )

        totals = (
            self._rows.mapInArrow(compute_partial_sums, "position bigint, value double")
            .groupBy("position")
            .agg(F.expr("sum(value) AS value"))
            .toArrow()
        )
        means = totals.sort_by("position")["value"].to_numpy() / self.n_rows
        sizes = [
            size
            for net in networks
            for size in (1, *(tensor.size for tensor in net.weights))
        ]
        slices = iter(np.split(means, np.cumsum(sizes)))
        return [
            LossGradient(
                next(slices).item(),
                cells.Weights(
                    *[next(slices).reshape(tensor.shape) for tensor in net.weights]
                ),
            )
            for net in networks
        ]


def _apply_gradient_step(
    network: RecurrentNet, loss_gradient: LossGradient, rate: float
) -> RecurrentNet:
    updated_weights = [
        tensor - rate * grad
        for tensor, grad in zip(network.weights, loss_gradient.gradient)
    ]
    return RecurrentNet(network.cell, cells.Weights(*updated_weights))
