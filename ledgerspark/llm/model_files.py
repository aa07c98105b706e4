"""Save and load fitted models, so that later corpora can be scored consistently without refitting.

A model is stored as a small Parquet table with one row per field: arrays in NPY format, and everything else as JSON.
Nothing is pickled, so loading a model executes no code from its files.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import fields
from io import BytesIO
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from ledgerspark.llm.language import LanguageModel
from ledgerspark.llm.quality import QualityModel
from ledgerspark.llm.toxicity import Lexicon

Model = TypeVar("Model", LanguageModel, Lexicon, QualityModel)
SCHEMA = pa.schema({"field": pa.string(), "json": pa.string(), "array": pa.binary()})


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new directory on any Hadoop file system. Fails without overwriting if `path` exists."""
    rows = [
        {"field": field.name, **_serialize_field(getattr(model, field.name))}
        for field in fields(model)
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).write.parquet(path)


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model exactly as it was saved. Raises `ValueError` if it is incomplete or not a `model_class`."""
    rows = spark.read.parquet(path).select(*SCHEMA.names).toArrow().to_pylist()
    if sorted(row["field"] for row in rows) != sorted(
        field.name for field in fields(model_class)
    ):
        raise ValueError(f"{path} does not hold a complete {model_class.__name__}")
    return model_class(**{row["field"]: _deserialize_field(row) for row in rows})


def _serialize_field(value: object) -> dict[str, str | bytes]:
    if not isinstance(value, np.ndarray):
        return {"json": json.dumps(value, default=_plain)}
    buffer = BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"array": buffer.getvalue()}


def _plain(values: Collection) -> dict | list:
    return dict(values) if isinstance(values, Mapping) else list(values)


def _deserialize_field(row: Mapping[str, str | bytes | None]) -> object:
    return (
        json.loads(row["json"])
        if row["array"] is None
        else np.load(BytesIO(row["array"]), allow_pickle=False)
    )
