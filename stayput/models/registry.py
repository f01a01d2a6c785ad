"""Access to model versions stored in a registry directory or in the platform's registry table."""

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.models.ensemble import Ensemble
from stayput.models.recurrent import RecurrentNet
from stayput.models.trees import BoostedTrees
from stayput.sources.files import Folder

_MANIFEST = "manifest.json"
_DEPLOYMENTS = "_deployments"


class UnknownModelError(LookupError):
    """Raised when a model version is missing or incomplete."""


class ModelRegistry:
    """A registry with one subdirectory per version. Writing the manifest commits a version, which is then immutable.

    The manifest is written last and references only the files from the same attempt, so an interrupted
    publish is invisible to readers and safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[str]:
        return [path.split("/")[0] for path in self._folder.glob(f"*/{_MANIFEST}")]

    def publish(
        self,
        version: str,
        model: Ensemble,
        report: Mapping[str, Any] | None = None,
        int8: bool = False,
    ) -> None:
        """Save the ensemble's trees and network as a new version, with an optional JSON training ``report``.

        If ``int8`` is set, the network's weights are quantized and stored as 8-bit integers.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.+-]*", version):
            raise ValueError(f"{version!r} cannot name a model version")
        if version in self.versions():
            raise FileExistsError(f"model version {version} is already published")
        attempt_id = uuid.uuid4().hex[:8]
        files = {
            "trees": f"trees-{attempt_id}.json",
            "network": f"{model.network.cell}-{attempt_id}.json",
        }
        self._folder.write_json(
            f"{version}/{files['trees']}", model.trees.to_document()
        )
        self._folder.write_json(
            f"{version}/{files['network']}", model.network.to_document(int8)
        )
        self._folder.write_json(
            f"{version}/{_MANIFEST}", {**files, "report": report or {}}
        )

    def load(self, version: str) -> Ensemble:
        manifest = self._read(version, _MANIFEST)
        return Ensemble(
            BoostedTrees.from_document(self._read(version, manifest["trees"])),
            RecurrentNet.from_document(self._read(version, manifest["network"])),
        )

    def report(self, version: str) -> dict[str, Any]:
        return self._read(version, _MANIFEST)["report"]

    def deployments(self) -> list[dict[str, Any]]:
        """Return all deployment records, oldest first, each with the deployed ``version`` and the ``previous`` one."""
        return [
            self._folder.read_json(name)
            for name in self._folder.glob(f"{_DEPLOYMENTS}/*.json")
        ]

    def in_service(self) -> str:
        """Return the version currently deployed for scoring."""
        if not (deployments := self.deployments()):
            raise UnknownModelError("no model version has been put into service")
        return deployments[-1]["version"]

    def put_into_service(self, version: str, **metadata: Any) -> None:
        """Deploy or roll back to ``version``, recording the decision and any JSON ``metadata`` in a single file."""
        self._read(version, _MANIFEST)
        history = self.deployments()
        record = {
            **metadata,
            "version": version,
            "previous": history[-1]["version"] if history else None,
        }
        self._folder.write_json(f"{_DEPLOYMENTS}/{len(history):06d}.json", record)

    def _read(self, version: str, filename: str) -> Any:
        try:
            return self._folder.read_json(f"{version}/{filename}")
        except FileNotFoundError as exc:
            raise UnknownModelError(
                f"model version {version} is unknown or incomplete"
            ) from exc


def save_trees(spark: SparkSession, trees: BoostedTrees, path: str) -> None:
    """Save a standalone boosted tree model to a new directory."""
    Folder(spark, path).write_json("trees.json", trees.to_document())


def load_trees(spark: SparkSession, path: str) -> BoostedTrees:
    return BoostedTrees.from_document(Folder(spark, path).read_json("trees.json"))


def save_network(spark: SparkSession, network: RecurrentNet, path: str) -> None:
    """Save a standalone network to a new directory."""
    Folder(spark, path).write_json("network.json", network.to_document())


def load_network(spark: SparkSession, path: str) -> RecurrentNet:
    return RecurrentNet.from_document(Folder(spark, path).read_json("network.json"))


def models_from_table(
    registry_df: DataFrame, versions: Sequence[str], cell: str = "lstm"
) -> dict[str, Ensemble]:
    """Load the given versions from the registry table as ensembles of their trees and their ``lstm`` or ``gru``."""
    rows = (
        registry_df.filter(F.col("model_version").isin(list(versions)))
        .toArrow()
        .to_pylist()
    )
    models = {
        row["model_version"]: Ensemble(
            BoostedTrees.from_document(row), RecurrentNet.from_records(cell, row[cell])
        )
        for row in rows
    }
    if missing := [version for version in versions if version not in models]:
        raise UnknownModelError(
            f"the registry table has no model version {', '.join(missing)}"
        )
    return {version: models[version] for version in versions}


def model_from_table(
    registry_df: DataFrame, version: str, cell: str = "lstm"
) -> Ensemble:
    return models_from_table(registry_df, [version], cell)[version]
