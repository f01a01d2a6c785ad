"""A single-layer recurrent network that predicts churn probability from its final hidden state."""

from base64 import b64decode, b64encode
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.models import cells
from stayput.session import create_small_df

# Pickle the cells module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cells)

INITIAL_DEVIATION = 0.1
INT8_LEVELS = 127


@dataclass(frozen=True, eq=False)
class RecurrentNet:
    """An ``lstm`` or ``gru`` with tensors ``Wg``, ``Ug``, ``bg`` per gate ``g`` and output layer ``Wy``, ``by``."""

    cell: str
    weights: cells.Weights

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, cell: str = "lstm", seed: int = 0
    ) -> "RecurrentNet":
        """Initialize a network with small, normally distributed weights and zero biases."""
        rng = np.random.default_rng(seed)
        tensors = {
            name: (
                np.zeros(shape)
                if name.startswith("b")
                else rng.normal(0, INITIAL_DEVIATION, shape)
            )
            for name, shape in _weight_shapes(cell, input_size, hidden_size).items()
        }
        return cls.from_tensors(cell, tensors)

    @classmethod
    def from_tensors(
        cls, cell: str, tensors: Mapping[str, np.ndarray]
    ) -> "RecurrentNet":
        gates = cells.CELLS[cell].gates
        hidden_size, input_size = np.shape(tensors.get(f"W{gates[0]}", [[]]))
        if {
            name: np.shape(tensor) for name, tensor in tensors.items()
        } != _weight_shapes(cell, input_size, hidden_size):
            raise ValueError(f"these tensors are not those of one {cell}")
        stacked = [
            np.array([tensors[prefix + gate] for gate in gates], dtype=float)
            for prefix in "WUb"
        ]
        return cls(
            cell,
            cells.Weights(
                *stacked, np.array(tensors["Wy"], float), np.array(tensors["by"], float)
            ),
        )

    @classmethod
    def from_records(
        cls, cell: str, records: Iterable[Mapping[str, Any]]
    ) -> "RecurrentNet":
        """Build a network from ``name, shape, weights`` records that store each tensor in row-major order."""
        return cls.from_tensors(
            cell,
            {
                record["name"]: np.reshape(_decode_weights(record), record["shape"])
                for record in records
            },
        )

    @property
    def input_size(self) -> int:
        return self.weights.W.shape[2]

    @property
    def hidden_size(self) -> int:
        return self.weights.W.shape[1]

    @property
    def tensors(self) -> dict[str, np.ndarray]:
        gates = enumerate(cells.CELLS[self.cell].gates)
        gate_tensors = {
            prefix + gate: getattr(self.weights, prefix)[index]
            for index, gate in gates
            for prefix in "WUb"
        }
        return {**gate_tensors, "Wy": self.weights.Wy, "by": self.weights.by}

    def probability(self, sequence_col: str = "x_seq") -> Column:
        """Return a column with the churn probability of each full sequence, which may be of any length."""
        cell = cells.CELLS[self.cell]
        weights = self.weights
        input_size = self.input_size

        @F.arrow_udf("double")
        def sequence_probability(sequences: pa.Array) -> pa.Array:
            return pa.array(
                cells.probabilities(
                    cell, weights, cells.unpack_sequences(sequences, input_size)
                )
            )

        return sequence_probability(sequence_col)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the churn probability as ``score``."""
        return df.withColumn("score", self.probability())

    def quantized(self) -> "RecurrentNet":
        """Return the network after simulated symmetric per-tensor int8 quantization, leaving biases unchanged."""
        return self.from_document(self.to_document(int8=True))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter, with its ``tensor`` name, row-major ``pos`` and ``weight``."""
        rows = [
            (name, *entry)
            for name, tensor in self.tensors.items()
            for entry in enumerate(tensor.ravel())
        ]
        return create_small_df(spark, rows, "tensor string, pos int, weight double")

    def to_document(self, int8: bool = False) -> dict[str, Any]:
        """Serialize the network. If ``int8`` is set, quantize all non-bias tensors to one signed byte per weight."""
        return {
            "cell": self.cell,
            "input_size": self.input_size,
            "hidden_size": self.hidden_size,
            "tensors": [
                {
                    "name": name,
                    "shape": tensor.shape,
                    **_encode_weights(
                        tensor.ravel(), int8 and not name.startswith("b")
                    ),
                }
                for name, tensor in self.tensors.items()
            ],
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "RecurrentNet":
        return cls.from_records(document["cell"], document["tensors"])


def _encode_weights(weights: np.ndarray, int8: bool) -> dict[str, Any]:
    if not int8:
        return {"weights": weights.tolist()}
    scale = np.abs(weights).max() / INT8_LEVELS
    quantized = np.sign(weights) * np.floor(np.abs(weights) / (scale or 1) + 0.5)
    return {"step": scale, "int8": b64encode(quantized.astype(np.int8)).decode()}


def _decode_weights(record: Mapping[str, Any]) -> np.ndarray:
    if "int8" in record:
        return np.frombuffer(b64decode(record["int8"]), np.int8) * float(record["step"])
    return np.array(record["weights"])


def _weight_shapes(
    cell: str, input_size: int, hidden_size: int
) -> dict[str, tuple[int, ...]]:
    shape_by_prefix = {
        "W": (hidden_size, input_size),
        "U": (hidden_size, hidden_size),
        "b": (hidden_size,),
    }
    gate_shapes = {
        prefix + gate: shape
        for gate in cells.CELLS[cell].gates
        for prefix, shape in shape_by_prefix.items()
    }
    return {**gate_shapes, "Wy": (1, hidden_size), "by": (1,)}
