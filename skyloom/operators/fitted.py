"""The common behaviour of steps that learn from train rows and are then applied to any rows."""

import dataclasses
import importlib
from collections.abc import Iterator
from typing import Any, Self

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from skyloom.concurrency import parallel_map
from skyloom.errors import NotFittedError, require
from skyloom.sources import files
from skyloom.sources.sinks import write_parquet

_STATE_FILE = "state.json"
_JSON_FORMAT = "json"
_ALLOWED_PACKAGES = ("skyloom.", "pyspark.ml.")


def learned() -> Any:
    """Declares a field of a ``Step`` that ``fit`` fills."""
    return dataclasses.field(default=None, init=False, repr=False)


@dataclasses.dataclass
class Step:
    """A dataclass of settings and ``learned`` fields, with ``fit`` and ``transform`` methods.

    Fields may hold JSON values, DataFrames, Spark ML models and other dataclasses of this library.
    Whatever grows with the data, such as statistics per location, is a DataFrame. A dataclass whose ``saved_apart``
    is true gets a folder of its own, as tables and Spark ML models do.
    """

    def require_fitted(self) -> None:
        """Fail unless ``fit`` or ``load`` has filled the learned fields."""
        if any(
            getattr(self, field.name) is None
            for field in dataclasses.fields(self)
            if not field.init
        ):
            raise NotFittedError(
                f"{type(self).__name__} must be fitted before it is used"
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the step to ``folder``: tables and models in subfolders, the rest as JSON."""
        self.require_fitted()
        parts: dict[str, DataFrame | Model | dict] = {}
        state = _serialize(self, "", parts)

        def write(name: str) -> None:
            if isinstance(parts[name], DataFrame):
                write_parquet(parts[name], folder + name)
            elif isinstance(parts[name], dict):
                files.write_json_file(
                    spark, f"{folder}{name}/{_STATE_FILE}", parts[name], indent=None
                )
            else:
                parts[name].write().overwrite().save(folder + name)

        parallel_map(spark, write, parts)
        files.write_json_file(spark, f"{folder}/{_STATE_FILE}", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """The step that ``save`` wrote to ``folder``, ready to transform new rows."""
        state = files.read_json_file(spark, f"{folder}/{_STATE_FILE}")
        kinds = {part["$part"]: part["kind"] for part in _iter_part_entries(state)}

        def read(name: str) -> Any:
            require(
                files.exists(spark, folder + name),
                f"the saved {cls.__name__} lacks {folder + name}",
            )
            if kinds[name] == _JSON_FORMAT:
                return _deserialize(
                    files.read_json_file(spark, f"{folder}{name}/{_STATE_FILE}"), {}
                )
            return (
                _load_class(kinds[name]).load(folder + name)
                if kinds[name]
                else spark.read.parquet(folder + name)
            )

        step = _deserialize(state, dict(zip(kinds, parallel_map(spark, read, kinds))))
        require(isinstance(step, cls), f"{folder} does not hold a {cls.__name__}")
        return step


def _get_qualified_class_name(value: object) -> str:
    return f"{type(value).__module__}.{type(value).__name__}"


def _load_class(name: str) -> Any:
    require(name.startswith(_ALLOWED_PACKAGES), f"refusing to load a {name}")
    module, _, attribute = name.rpartition(".")
    found = getattr(importlib.import_module(module), attribute)
    is_loadable = isinstance(found, type) and (
        dataclasses.is_dataclass(found) or issubclass(found, Model)
    )
    require(is_loadable, f"refusing to load a {name}")
    return found


def _serialize(
    value: Any, name: str, parts: dict[str, DataFrame | Model | dict]
) -> Any:
    """``value`` as JSON, with its tables and models moved to ``parts`` under their place in the step."""
    if isinstance(value, DataFrame | Model):
        parts[name] = value
        return {
            "$part": name,
            "kind": (
                _get_qualified_class_name(value) if isinstance(value, Model) else None
            ),
        }
    if dataclasses.is_dataclass(value):
        content = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        described = {
            "$class": _get_qualified_class_name(value),
            "fields": _serialize(content, name, parts),
        }
        if not getattr(value, "saved_apart", False):
            return described
        parts[name] = described
        return {"$part": name, "kind": _JSON_FORMAT}
    if isinstance(value, dict):
        return {
            key: _serialize(item, f"{name}/{key}", parts) for key, item in value.items()
        }
    if isinstance(value, list | tuple):
        return [
            _serialize(item, f"{name}/{index}", parts)
            for index, item in enumerate(value)
        ]
    return value


def _iter_part_entries(state: Any) -> Iterator[dict]:
    if isinstance(state, dict) and "$part" in state:
        yield state
    elif isinstance(state, dict | list):
        for item in state.values() if isinstance(state, dict) else state:
            yield from _iter_part_entries(item)


def _deserialize(state: Any, parts: dict[str, Any]) -> Any:
    if isinstance(state, list):
        return [_deserialize(item, parts) for item in state]
    if not isinstance(state, dict):
        return state
    if "$part" in state:
        return parts[state["$part"]]
    if "$class" not in state:
        return {key: _deserialize(item, parts) for key, item in state.items()}
    kind = _load_class(state["$class"])
    content = _deserialize(state["fields"], parts)
    settings = {field.name for field in dataclasses.fields(kind) if field.init}
    restored = kind(**{name: content[name] for name in settings})
    for name in content.keys() - settings:
        setattr(restored, name, content[name])
    return restored
