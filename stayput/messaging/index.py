"""An inverted-file (IVF) vector index: documents are assigned to k-means cells, and queries probe the nearest cells."""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayput.messaging.retrieval import TOP_K
from stayput.operators import similarity
from stayput.operators.nearest import knn_join, filter_nonzero_embeddings
from stayput.session import materialized, spread
from stayput.sources.files import Folder

TRAINING_ROWS_PER_CELL = 64

# Size limit for the centroid broadcast. Fits the default cell count for a trillion 64-dimensional vectors.
MAX_CENTROID_BYTES = 512 << 20

_MANIFEST = "index.json"


class VectorIndex:
    """An IVF index stored at ``path``. An incomplete build has no manifest and cannot be loaded."""

    def __init__(self, spark: SparkSession, path: str):
        manifest = Folder(spark, path).read_json(_MANIFEST)
        self._sizes = np.array(manifest["sizes"])
        self._centres = spark.sparkContext.broadcast(
            (np.array(manifest["cells"]), np.array(manifest["centres"]))
        )
        self._documents = _read_documents(spark, path)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        n_cells: int | None = None,
        training_rows_per_cell: int = TRAINING_ROWS_PER_CELL,
        seed: int = 0,
    ) -> "VectorIndex":
        """Build an index in a new directory. ``n_cells`` defaults to the square root of the document count.

        Centroids are trained on about ``training_rows_per_cell`` sampled documents each; all documents are indexed.
        """
        spark = documents.sparkSession
        documents = filter_nonzero_embeddings(spread(documents)).select(
            "doc_id", "embedding"
        )
        centroids = _train_centroids(documents, n_cells, training_rows_per_cell, seed)
        centroid_broadcast = spark.sparkContext.broadcast(
            (np.arange(len(centroids)), centroids)
        )
        documents.withColumn(
            "cell", _nearest_cells(centroid_broadcast, 1)[0]
        ).write.parquet(f"{path}/documents")

        sizes = dict(
            sorted(_read_documents(spark, path).groupBy("cell").count().collect())
        ) or {0: 0}
        manifest = {
            "cells": list(sizes),
            "centres": centroids[list(sizes)].tolist(),
            "sizes": list(sizes.values()),
        }
        Folder(spark, path).write_json(_MANIFEST, manifest)
        return cls(spark, path)

    def search(
        self, questions: DataFrame, k: int = TOP_K, n_probes: int | None = None
    ) -> DataFrame:
        """Return each question's top ``k`` documents from its ``n_probes`` nearest cells, with exact cosine scores.

        More probes improve recall. The default is twice the square root of the number of cells.
        """
        n_probes = n_probes or math.ceil(2 * math.sqrt(len(self._sizes)))
        # Probe enough cells that even the smallest hold k documents in total, or a query could return too few results.
        min_probes = int(np.searchsorted(np.sort(self._sizes).cumsum(), k)) + 1
        cells = _nearest_cells(self._centres, max(n_probes, min_probes))
        probes = materialized(
            filter_nonzero_embeddings(spread(questions)).withColumn("cells", cells)
        )
        probes = probes.selectExpr("question_id", "embedding", "explode(cells) AS cell")
        return knn_join(
            probes, self._documents, k, ["question_id"], ["doc_id"], within=["cell"]
        )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/documents")


def _train_centroids(
    documents: DataFrame, requested_cells: int | None, rows_per_cell: int, seed: int
) -> np.ndarray:
    n_documents, n_dims = documents.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 0)"
    ).first()
    n_cells = min(requested_cells or math.isqrt(n_documents), n_documents)
    if n_cells * n_dims * np.float64().nbytes > MAX_CENTROID_BYTES:
        raise ValueError(
            f"{n_cells} centres of {n_dims} numbers are too many to broadcast; ask for fewer cells"
        )
    if n_cells < 2:
        centroids = np.array([row.embedding for row in documents.take(1)] or [[1.0]])
    else:
        sample = documents.sample(min(1.0, rows_per_cell * n_cells / n_documents), seed)
        kmeans = KMeans(
            k=n_cells, distanceMeasure="cosine", initMode="random", maxIter=5, seed=seed
        )
        vectors = materialized(
            sample.select(array_to_vector(F.col("embedding")).alias("features"))
        )
        centroids = np.array(kmeans.fit(vectors).clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _nearest_cells(centroid_broadcast: Broadcast, n: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        cell_ids, centroids = centroid_broadcast.value
        indices = np.zeros((len(embeddings), 1), dtype=np.int64)
        if len(cell_ids) > 1:
            indices, _ = similarity.best_matches(
                similarity.unit_vectors(embeddings), centroids, n
            )
        return pa.ListArray.from_arrays(
            np.arange(0, indices.size + 1, indices.shape[1]), cell_ids[indices.ravel()]
        )

    return nearest_cells("embedding")
