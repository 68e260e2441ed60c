"""Save and load fitted models, so that later batches of a corpus are scored consistently.

A model is stored as a Parquet table with one row per field, serialized in NumPy's .npy format. Nothing is pickled.
"""

from __future__ import annotations

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.types import BinaryType

from adoptgauge.errors import MissingInputError
from adoptgauge.frames import create_small_df
from adoptgauge.schemas import TEXT, build_schema

Model = TypeVar("Model")

STORED_MODEL_SCHEMA = build_schema(kind=TEXT, field=TEXT, value=BinaryType())


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a `NeighbourModel`, `FactorizationMachine` or `SecretForest` to `path`, which must not exist yet."""
    rows = [
        (type(model).__name__, field.name, _serialize(getattr(model, field.name)))
        for field in fields(model)
    ]
    create_small_df(spark, rows, STORED_MODEL_SCHEMA).coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load the model that `save_model` wrote to `path`. It must be of type `model_class`."""
    model_df = spark.read.schema(STORED_MODEL_SCHEMA).parquet(path)
    values = {
        row.field: _deserialize(row.value)
        for row in model_df.filter(model_df["kind"] == model_class.__name__).collect()
    }
    if values.keys() != {field.name for field in fields(model_class)}:
        raise MissingInputError(f"{path} holds no whole {model_class.__name__}")
    return model_class(**values)


def _serialize(value: np.ndarray | tuple[str, ...] | int) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def _deserialize(data: bytes) -> np.ndarray | tuple[str, ...] | int:
    array = np.load(io.BytesIO(data), allow_pickle=False)
    if array.dtype.kind == "U":
        return tuple(array.tolist())
    return array if array.ndim else array.item()
