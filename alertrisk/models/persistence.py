"""Save and load fitted models without pickling them.

A model is a nested structure of this package's dataclasses, whose leaves are primitive values, NumPy arrays,
Spark ML models and DataFrames. It is published as one small table with a JSON manifest row and one row per array.
Spark ML models and DataFrames are first written alongside it, each to its own directory, so the whole model is
replaced atomically.
"""

from __future__ import annotations

import dataclasses
import importlib
import io
import json
import uuid
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from alertrisk.sources.store import VersionedTableStore

_OWN_MODULES = f"{__name__.partition('.')[0]}."
_SPARK_MODULES = "pyspark.ml."


def save_model(store: VersionedTableStore, name: str, model: Any) -> None:
    """Serialize ``model`` and publish it as the table ``name``."""
    arrays: list[bytes] = []

    def serialize(value: Any) -> Any:
        class_path = f"{type(value).__module__}:{type(value).__name__}"
        folder = f"{name}_parts/{uuid.uuid4().hex}"
        if isinstance(value, DataFrame):
            value.write.parquet(f"{store.root}/{folder}")
            return {"table": folder}
        if isinstance(value, Transformer):
            value.save(f"{store.root}/{folder}")
            return {"spark_model": class_path, "folder": folder}
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: serialize(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {"dataclass": class_path, "fields": fields}
        if isinstance(value, np.ndarray):
            np.save(buffer := io.BytesIO(), value, allow_pickle=False)
            arrays.append(buffer.getvalue())
            return {"array": len(arrays)}
        if isinstance(value, Mapping):
            return {"mapping": {key: serialize(item) for key, item in value.items()}}
        return list(map(serialize, value)) if isinstance(value, list | tuple) else value

    parts = [json.dumps(serialize(model)).encode(), *arrays]
    store.publish(
        name,
        store.spark.createDataFrame(
            pa.table({"part": np.arange(len(parts)), "content": parts})
        ),
    )


def load_model(store: VersionedTableStore, name: str) -> Any:
    """Load a model written by ``save_model``."""
    parts = dict(store.read(name).collect())

    def deserialize(spec: Any) -> Any:
        match spec:
            case {"table": folder}:
                return store.spark.read.parquet(f"{store.root}/{folder}")
            case {"spark_model": class_path, "folder": folder}:
                return _resolve_class(class_path, _SPARK_MODULES).load(
                    f"{store.root}/{folder}"
                )
            case {"dataclass": class_path, "fields": fields}:
                return _resolve_class(class_path, _OWN_MODULES)(
                    **{field: deserialize(item) for field, item in fields.items()}
                )
            case {"array": part_id}:
                return np.load(io.BytesIO(parts[part_id]), allow_pickle=False)
            case {"mapping": items}:
                return {key: deserialize(item) for key, item in items.items()}
            case list():
                return tuple(map(deserialize, spec))
        return spec

    return deserialize(json.loads(parts[0]))


def _resolve_class(class_path: str, allowed_prefix: str) -> type:
    module, _, class_name = class_path.partition(":")
    cls = (
        getattr(importlib.import_module(module), class_name)
        if module.startswith(allowed_prefix)
        else None
    )
    if not (
        dataclasses.is_dataclass(cls)
        or isinstance(cls, type)
        and issubclass(cls, Transformer)
    ):
        raise ValueError(f"{class_path} cannot be part of a saved model")
    return cls
