"""JSON serialization for settings, fitted parameters and job reports. Doubles round-trip at full precision."""

import dataclasses
import json
import types
import typing
from collections.abc import Mapping
from datetime import date
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from rentframe.sources import files

Document = TypeVar("Document")


def to_json(document: Any) -> str:
    """Serialize a dataclass to JSON."""
    return json.dumps(
        dataclasses.asdict(document),
        indent=2,
        ensure_ascii=False,
        default=date.isoformat,
    )


def from_json(document_type: type[Document], text: str) -> Document:
    """Deserialize JSON into a dataclass. Missing keys use their defaults; unknown keys raise ValueError."""
    return _convert(document_type, json.loads(text))


def save_document(spark: SparkSession, path: str, document: Any) -> None:
    """Save a dataclass as JSON, overwriting any existing file."""
    files.write_text(spark, path, to_json(document))


def load_document(
    spark: SparkSession, path: str, document_type: type[Document]
) -> Document:
    """Load a dataclass of the given type from a JSON file."""
    return from_json(document_type, files.read_text(spark, path))


def _convert(target_type: Any, value: Any) -> Any:
    """Recursively convert a parsed JSON value to the annotated type."""
    origin = typing.get_origin(target_type)
    type_args = typing.get_args(target_type)
    if value is None:
        return None
    if origin in (types.UnionType, typing.Union):
        return _convert(type_args[0], value)
    if origin is tuple:
        if not isinstance(value, list):
            raise ValueError(f"Expected a list, got {value!r}")
        return tuple(_convert(type_args[0], item) for item in value)
    if origin is Mapping:
        return {key: _convert(type_args[1], item) for key, item in value.items()}
    if dataclasses.is_dataclass(target_type):
        field_types = typing.get_type_hints(target_type)
        if unknown_keys := sorted(set(value) - set(field_types)):
            raise ValueError(
                f"{target_type.__name__} has no setting named {', '.join(unknown_keys)}"
            )
        return target_type(
            **{name: _convert(field_types[name], item) for name, item in value.items()}
        )
    return date.fromisoformat(value) if target_type is date else value
