"""Document quality classifier using gradient-boosted trees trained on text statistics of labelled documents.

Features are computed within each partition, so the text is never shuffled or collected. The forest is fitted on the
features of a bounded sample and then sent to the tasks as a few small arrays.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seekframe.functions.arrays import to_list_array, as_matrix
from seekframe.llm.batches import Columns, store, text_bytes, with_computed_columns
from seekframe.llm.boosted_trees import BoostingParams, Forest, fit_forest
from seekframe.llm.ragged import Ragged
from seekframe.llm.text_statistics import compute_text_statistics
from seekframe.session import broadcast_if_small, temporary_scratch

# Feature names, ordered by feature index.
FEATURES = tuple(compute_text_statistics(Ragged.of_bytes(pa.array([""]))))
MAX_TRAINING_DOCUMENTS = 100_000
# Report up to WEAK_POINTS features per document, each of which lowers its log-odds by at least WEAK_FROM.
WEAK_POINTS, WEAK_FROM = 3, 0.5


def _features(texts: Ragged) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def _extract_feature_lists(texts: Ragged) -> Columns:
    return {"features": to_list_array(_features(texts))}


def _scores(forest: Forest, texts: Ragged) -> Columns:
    features = _features(texts)
    return {
        "score": forest.predict(features),
        "weak_points": _top_negative_features(forest.contributions(features)),
    }


def _top_negative_features(contributions: np.ndarray) -> pa.Array:
    top_indices = np.argsort(contributions, axis=1, kind="stable")[:, :WEAK_POINTS]
    meets_threshold = (
        np.take_along_axis(contributions, top_indices, axis=1) <= -WEAK_FROM
    )
    offsets = np.append(0, meets_threshold.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(FEATURES).take(top_indices[meets_threshold])
    )


def sample_by_min_hash(df: DataFrame, min_rows: int) -> DataFrame:
    """Sample about ``2 * min_rows`` rows, including the ``min_rows`` with the smallest id hashes. Ids must be unique.

    Prefiltering avoids the cost of a plain sort and limit, which sends ``min_rows`` rows per partition to one task.
    """
    fraction = 2 * min_rows / max(df.count(), 1)
    while fraction < 1:
        sample_df = df.where(F.xxhash64("doc_id") < int(fraction * 2**64) - 2**63)
        if sample_df.count() >= min_rows:
            return sample_df
        fraction *= 2
    return df


def sample_labelled_features(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``features`` for at most ``max_documents`` labelled ids, sampled by hash."""
    labels_df = labels.select(
        "doc_id", (F.col("quality") == 1).cast("double").alias("label")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.avg("label").alias("label"))
    candidates_df = sample_by_min_hash(
        store(labels_df.join(docs.select("doc_id").distinct(), "doc_id")), max_documents
    )
    sample_df = store(
        candidates_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sample_df, max_documents), "doc_id"
    )
    features_df = with_computed_columns(
        texts, text_bytes(), "features array<float>", lambda: _extract_feature_lists
    )
    return features_df.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> Forest:
    """Fit a forest to ``labels`` (doc_id, quality) on a sample of at most ``max_documents`` labelled documents.

    Labels with nulls or without a matching document are ignored. Multiple labels for an id are averaged, and an id with
    multiple document rows uses its longest text. If there are no labels, the model scores every document 0.5.
    """
    with temporary_scratch(docs.sparkSession):
        sample = (
            sample_labelled_features(docs, labels, max_documents)
            .toArrow()
            .sort_by("doc_id")
        )
    features = as_matrix(sample["features"].combine_chunks(), len(FEATURES))
    return fit_forest(features, sample["label"].to_numpy(), params)


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``score``, the predicted probability that a document is high quality, based only on its text.

    ``weak_points`` lists the ``FEATURES`` that lower the score most, most negative first, and is empty if none reaches
    the threshold. Empty or null text has all-zero features and is scored like any other text.
    """
    return with_computed_columns(
        docs,
        text_bytes(),
        "score double, weak_points array<string>",
        lambda: partial(_scores, forest),
    )
