"""Save and load a vector index model as a single small Parquet file, with one row per centroid or codeword."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seekframe.functions.arrays import to_list_array, as_matrix
from seekframe.operators.kmeans import Clustering
from seekframe.operators.quantizer import Quantizer
from seekframe.sources.files import Files

_SCHEMA = "kind string, sub_vector int, entry_no int, elements array<double>, row_count bigint, sum_distance double"
_MODEL_FILENAME = "model.parquet"


def save_model(spark: SparkSession, model: Quantizer, folder: str) -> None:
    """Write ``model`` and its metric to ``folder``."""
    tables = [_clustering_to_table(model.coarse, "centroid", -1)]
    if model.codebooks is not None:
        tables.append(_clustering_to_table(model.codebooks, "codeword", 0))
    metadata = {
        "metric": model.metric,
        "dimension": str(model.dimension),
        "sub_vectors": str(model.sub_vectors),
    }
    metadata["leaves_per_cell"] = str(model.leaves_per_cell)
    buffer = pa.BufferOutputStream()
    pq.write_table(
        pa.concat_tables(tables).replace_schema_metadata(metadata),
        buffer,
        use_dictionary=False,
    )
    Files(spark, folder).publish(
        f"{folder}/{_MODEL_FILENAME}", buffer.getvalue().to_pybytes()
    )


def load_model(spark: SparkSession, folder: str) -> Quantizer:
    """Load a model written by ``save_model``."""
    table = pq.ParquetFile(
        pa.BufferReader(Files(spark, folder).read(f"{folder}/{_MODEL_FILENAME}"))
    ).read()
    metadata = {
        key.decode(): value.decode() for key, value in table.schema.metadata.items()
    }
    dimension = int(metadata["dimension"])
    sub_vectors = int(metadata["sub_vectors"])
    codebooks = (
        _table_to_clustering(table, "codeword", sub_vectors, dimension)
        if sub_vectors
        else None
    )
    coarse = _table_to_clustering(table, "centroid", 1, dimension)
    return Quantizer(
        metadata["metric"], coarse, codebooks, int(metadata["leaves_per_cell"])
    )


def read_model(spark: SparkSession, folder: str) -> DataFrame:
    """Read a saved model's centroids and codewords, with each cluster's row count and sum of squared distances."""
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/{_MODEL_FILENAME}")


def _clustering_to_table(
    clustering: Clustering, kind: str, first_subspace: int
) -> pa.Table:
    num_subspaces, num_centroids, width = clustering.centroids.shape
    return pa.table(
        {
            "kind": pa.repeat(kind, num_subspaces * num_centroids),
            "sub_vector": np.repeat(
                np.arange(num_subspaces, dtype=np.int32) + first_subspace, num_centroids
            ),
            "entry_no": np.tile(
                np.arange(num_centroids, dtype=np.int32), num_subspaces
            ),
            "elements": to_list_array(clustering.centroids.reshape(-1, width)),
            "row_count": clustering.counts.ravel().astype(np.int64),
            "sum_distance": clustering.distances.ravel(),
        }
    )


def _table_to_clustering(
    table: pa.Table, kind: str, num_subspaces: int, dimension: int
) -> Clustering:
    rows = table.filter(pc.equal(table["kind"], kind))
    shape = (num_subspaces, len(rows) // num_subspaces)
    width = dimension // num_subspaces
    centroids = as_matrix(rows["elements"].combine_chunks(), width).reshape(
        *shape, width
    )
    return Clustering(
        centroids,
        *(
            rows[name].to_numpy().reshape(shape)
            for name in ("row_count", "sum_distance")
        ),
        [],
    )
