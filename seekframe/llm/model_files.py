"""Save and load a ``Forest`` or ``Whitening`` for reuse on later batches, or ``Moments`` for incremental fitting."""

from __future__ import annotations

import io
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from seekframe.llm.boosted_trees import Forest
from seekframe.llm.whitening import Moments, Whitening
from seekframe.sources.files import Files


def save_model(
    spark: SparkSession, model: Forest | Whitening | Moments, path: str
) -> None:
    """Atomically write the model's arrays to a new file at any Hadoop path. Fails if the file already exists."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **{field.name: getattr(model, field.name) for field in fields(model)}
    )
    Files(spark, path).publish(path, buffer.getvalue())


def load_model[Model: (Forest, Whitening, Moments)](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a model written by ``save_model``. The file holds only numeric arrays, so loading it executes no code."""
    with np.load(
        io.BytesIO(Files(spark, path).read(path)), allow_pickle=False
    ) as arrays:
        if set(arrays) != {field.name for field in fields(model_class)}:
            raise ValueError(f"{path} holds no {model_class.__name__}")
        return model_class(
            **{
                name: array if array.ndim else array.item()
                for name, array in arrays.items()
            }
        )
