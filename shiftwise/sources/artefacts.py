"""Save and load fitted stages by name in a data-only format.

A stage is a dataclass from this package containing numbers, arrays and other stages. It is serialized to
Parquet as JSON metadata and raw arrays, so loading never executes stored code. A DataFrame inside a stage,
such as a nearest-neighbour model's training rows, is written alongside it as a separate table.
"""

from __future__ import annotations

import dataclasses
import importlib
import io
import json
from collections.abc import Mapping
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shiftwise import runtime, storage
from shiftwise.sources.versions import commit_version, committed_versions

_SCHEMA = "name string, description string, arrays array<binary>"
_STAGE_PACKAGE = "shiftwise.operators"


def save_artefacts(
    spark: SparkSession, model_dir: str, artefacts: Mapping[str, Any]
) -> None:
    """Commit all artefacts as a new version in ``model_dir``, superseding earlier versions for subsequent loads."""

    def write_version(version_dir: str) -> None:
        table_ids = count()

        def write_table(df: DataFrame) -> str:
            name = f"table-{next(table_ids)}"
            df.write.parquet(storage.join_path(version_dir, name))
            return name

        arrays = {name: [] for name in artefacts}
        descriptions = [
            json.dumps(_serialize_value(value, arrays[name], write_table))
            for name, value in artefacts.items()
        ]
        columns = {
            "name": list(artefacts),
            "description": descriptions,
            "arrays": list(arrays.values()),
        }
        runtime.create_small_dataframe(spark, columns, _SCHEMA).write.parquet(
            storage.join_path(version_dir, "artefacts")
        )

    commit_version(spark, model_dir, "model", write_version)


def load_artefacts(spark: SparkSession, model_dir: str, *names: str) -> dict[str, Any]:
    """Load the named artefacts from the latest committed version. Raise ``FileNotFoundError`` if any is missing."""
    versions = committed_versions(spark, model_dir)
    if not versions:
        raise FileNotFoundError(f"No model is stored at {model_dir}")
    version_dir = versions[-1]
    artefacts_df = spark.read.schema(_SCHEMA).parquet(
        storage.join_path(version_dir, "artefacts")
    )
    rows_by_name = {
        row.name: row
        for row in artefacts_df.where(artefacts_df["name"].isin(*names)).collect()
    }
    if missing := [name for name in names if name not in rows_by_name]:
        raise FileNotFoundError(
            f"The model at {version_dir} lacks {', '.join(missing)}"
        )

    def deserialize(node: Any, arrays: list[bytes]) -> Any:
        match node:
            case {"array": index}:
                return np.load(io.BytesIO(arrays[index]), allow_pickle=False)
            case {"table": name}:
                return spark.read.parquet(storage.join_path(version_dir, name))
            case {"entries": entries}:
                return {key: deserialize(value, arrays) for key, value in entries}
            case {"stage": stage_name, "fields": fields}:
                return _resolve_stage_class(stage_name)(
                    **{
                        field: deserialize(value, arrays)
                        for field, value in fields.items()
                    }
                )
            case list():
                return tuple(deserialize(item, arrays) for item in node)
        return node

    return {
        name: deserialize(
            json.loads(rows_by_name[name].description), rows_by_name[name].arrays
        )
        for name in names
    }


def _serialize_value(value: Any, arrays: list[bytes], write_table) -> Any:
    if isinstance(value, np.ndarray):
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        arrays.append(buffer.getvalue())
        return {"array": len(arrays) - 1}
    if isinstance(value, DataFrame):
        return {"table": write_table(value)}
    if isinstance(value, Mapping):
        return {
            "entries": [
                [key, _serialize_value(item, arrays, write_table)]
                for key, item in value.items()
            ]
        }
    if isinstance(value, (list, tuple)):
        return [_serialize_value(item, arrays, write_table) for item in value]
    if dataclasses.is_dataclass(value):
        stage_name = f"{type(value).__module__}.{type(value).__name__}".removeprefix(
            f"{_STAGE_PACKAGE}."
        )
        fields = dataclasses.fields(_resolve_stage_class(stage_name))
        serialized_fields = {
            field.name: _serialize_value(
                getattr(value, field.name), arrays, write_table
            )
            for field in fields
        }
        return {"stage": stage_name, "fields": serialized_fields}
    return value.item() if isinstance(value, np.generic) else value


def _resolve_stage_class(stage_name: str) -> type:
    module_name, _, class_name = stage_name.rpartition(".")
    stage_class = getattr(
        importlib.import_module(f"{_STAGE_PACKAGE}.{module_name}"), class_name, None
    )
    if not (isinstance(stage_class, type) and dataclasses.is_dataclass(stage_class)):
        raise TypeError(f"{stage_name} is not a stage that can be stored")
    return stage_class
