"""Ensemble model that takes the unweighted mean of the boosted-tree and recurrent-network probabilities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.models.boosting import TreeSettings, train_trees
from stayput.models.descent import DEFAULT_EPOCHS, DEFAULT_RATE, NetworkTrainer
from stayput.models.recurrent import RecurrentNet
from stayput.models.trees import BoostedTrees
from stayput.session import run_concurrently


@dataclass(frozen=True)
class Ensemble:
    """Boosted trees on ``x_static`` and a recurrent network on ``x_seq``."""

    trees: BoostedTrees
    network: RecurrentNet

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``p_gbdt``, ``p_lstm`` (the network's probability, for any cell type) and their mean, ``score``."""
        predictions_df = self.trees.transform(
            df.withColumn("p_lstm", self.network.probability()), "p_gbdt"
        )
        return predictions_df.withColumn("score", F.expr("(p_gbdt + p_lstm) / 2"))


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for the recurrent network. ``input_size`` is inferred from the data unless set.

    Training runs ``epochs`` gradient descent steps at learning rate ``rate``. With ``converge``, it uses adaptive
    step sizes and early stopping.
    """

    hidden_size: int = 16
    epochs: int = DEFAULT_EPOCHS
    rate: float = DEFAULT_RATE
    cell: str = "lstm"
    seed: int = 0
    input_size: int | None = None
    converge: bool = False

    def untrained(self, trainer: NetworkTrainer) -> RecurrentNet:
        return RecurrentNet.initial(
            self.input_size or trainer.input_size,
            self.hidden_size,
            self.cell,
            self.seed,
        )


# Use when scores are interpreted as probabilities: a few gradient descent steps would leave the output near 0.5.
CONVERGED_NETWORK = NetworkSettings(epochs=200, converge=True)


def train_ensemble(
    examples: DataFrame,
    tree_settings: TreeSettings = TreeSettings(),
    network_settings: NetworkSettings = NetworkSettings(),
    feature_names: Sequence[str] | None = None,
    start: RecurrentNet | None = None,
) -> Ensemble:
    """Train both models concurrently on the labelled examples, warm-starting the network from ``start`` if given."""

    def train_network() -> RecurrentNet:
        trainer = NetworkTrainer(examples)
        network = start or network_settings.untrained(trainer)
        if network_settings.converge:
            return trainer.converge(network, network_settings.epochs)
        return trainer.fit([network], network_settings.epochs, network_settings.rate)[0]

    jobs = [lambda: train_trees(examples, tree_settings, feature_names), train_network]
    return Ensemble(*run_concurrently(examples.sparkSession, jobs))
