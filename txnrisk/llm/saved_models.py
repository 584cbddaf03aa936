"""Save and load fitted models so that later crawls are scored with the same weights.

A model is serialised as plain NumPy arrays in a single Parquet row, on any file system that Spark can write to.
Pickle is disabled on load, so loading never executes code from the file.
"""

import io
from collections.abc import Callable, Mapping
from typing import Protocol, Self

import numpy as np
from pyspark.sql import SparkSession

from txnrisk.sources.workspace import Table

SCHEMA = "kind string, arrays binary"

Arrays = Mapping[str, np.ndarray]


class Model(Protocol):
    def to_arrays(self) -> Arrays: ...

    @classmethod
    def from_arrays(cls, arrays: Arrays) -> Self: ...


def save_model(spark: SparkSession, model: Model, model_dir: str) -> None:
    """Atomically replace the model in ``model_dir``. Readers see the previous model until the write completes."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **model.to_arrays())
    Table(spark, model_dir).replace(
        spark.createDataFrame([(type(model).__name__, buffer.getvalue())], SCHEMA)
    )


def load_model[M: Model](
    spark: SparkSession, model_class: type[M], model_dir: str
) -> M:
    """Load the current model from ``model_dir``.

    Raises ``FileNotFoundError`` if no model is saved there, or ``ValueError`` if its type is not ``model_class``.
    """
    row = Table(spark, model_dir, schema=SCHEMA).read().first()
    if row.kind != model_class.__name__:
        raise ValueError(
            f"{model_dir} holds a {row.kind}, not a {model_class.__name__}"
        )
    return model_class.from_arrays(
        dict(np.load(io.BytesIO(row.arrays), allow_pickle=False))
    )


def load_or_fit[M: Model](
    spark: SparkSession,
    model_class: type[M],
    model_dir: str | None,
    fit: Callable[[], M | None],
) -> M | None:
    """Load the saved model if one exists. Otherwise call ``fit``, saving any fitted model if ``model_dir`` is set."""
    if model_dir and Table(spark, model_dir).exists():
        return load_model(spark, model_class, model_dir)
    model = fit()
    if model_dir and model is not None:
        save_model(spark, model, model_dir)
    return model
