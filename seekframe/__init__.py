"""Vector, full-text and hybrid search over Parquet tables, as Spark jobs."""

import sys

from pyspark import cloudpickle

from seekframe.database import Database
from seekframe.functions.filters import Compare
from seekframe.indexes.catalog import IndexSpec
from seekframe.operators.changes import MergeRules
from seekframe.operators.knn import VectorSpace, WithinDistance, nearest_neighbours
from seekframe.operators.pruned_knn import pruned_neighbours
from seekframe.operators.queries import QueryBatch
from seekframe.operators.rerank import RankedLists, ReciprocalRankFusion, Reranker
from seekframe.sources.schema import vector_field
from seekframe.sources.snapshot import Batch
from seekframe.table import Table

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Batch",
    "Compare",
    "Database",
    "IndexSpec",
    "MergeRules",
    "QueryBatch",
    "RankedLists",
    "ReciprocalRankFusion",
    "Reranker",
    "Table",
    "VectorSpace",
    "WithinDistance",
    "nearest_neighbours",
    "pruned_neighbours",
    "vector_field",
]
