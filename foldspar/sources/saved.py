"""Serialize fitted objects as JSON alongside Parquet tables and MLlib models. No code is pickled."""

import dataclasses
import importlib
import logging
import sys
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldspar.session import run_concurrently
from foldspar.sources.folders import Folder
from foldspar.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Allowlist of modules that deserialization may import. The caller must import any other class beforehand.
_ALLOWED_MODULE_PREFIXES = ("foldspar.", "pyspark.ml.")


class Saveable:
    """Base class for dataclasses that :func:`save` can serialize and :func:`load` may instantiate."""


def save(workspace: Workspace, name: str, value: Any, recipe: Any = None) -> None:
    """Save a value and all its nested tables and models as a single version."""
    with workspace.new_version(name) as version:
        write_tasks: list[Callable[[], object]] = []
        version.facts.update(
            value=_encode(value, version.folder, "value", write_tasks),
            recipe=describe(recipe),
        )
        run_concurrently(workspace.spark, *write_tasks)


def load(workspace: Workspace, name: str) -> Any:
    """Load a value written by :func:`save`."""
    version = workspace.require(name)
    return _decode(version.facts["value"], version.folder)


def load_or_build(
    workspace: Workspace,
    name: str,
    build: Callable[[], Any],
    recipe: Any = None,
    rebuild: bool = False,
) -> Any:
    """Load a value, first building and saving it if it is missing, ``recipe`` has changed or ``rebuild`` is set."""
    version = workspace.latest(name)
    if rebuild or version is None or version.facts["recipe"] != describe(recipe):
        save(workspace, name, build(), recipe)
    else:
        log.info("reusing %s", version.folder.path)
    return load(workspace, name)


def describe(config: Any) -> Any:
    """Return a JSON representation of a stage, model or other configuration so later runs can detect changes."""
    return _encode(config, None, "value", [])


def _get_class_name(value: object) -> str:
    return f"{type(value).__module__}:{type(value).__qualname__}"


def _find_class(name: str, base_class: type) -> type:
    module_name, _, class_name = name.partition(":")
    if module_name.startswith(_ALLOWED_MODULE_PREFIXES):
        importlib.import_module(module_name)
    cls = getattr(sys.modules.get(module_name), class_name, None)
    if not (isinstance(cls, type) and issubclass(cls, base_class)):
        raise ValueError(f"{name} is not a known {base_class.__name__} class")
    return cls


def _encode(
    value: Any,
    folder: Folder | None,
    label: str,
    write_tasks: list[Callable[[], object]],
) -> Any:
    """Convert a value to JSON-serializable form, deferring table and model writes by adding them to ``write_tasks``."""
    subdir = f"{len(write_tasks)}-{label if label.isidentifier() else 'part'}"
    match value:
        case DataFrame():
            write_tasks.append(lambda: (folder / subdir).write_table(value))
            return {"table": subdir, "schema": value.schema.jsonValue()}
        case MLWritable():
            write_tasks.append(lambda: value.save((folder / subdir).path))
            return {"model": subdir, "class": _get_class_name(value)}
        case Saveable():
            names = [field.name for field in dataclasses.fields(value)]
            fields = {
                name: _encode(getattr(value, name), folder, name, write_tasks)
                for name in names
            }
            return {"class": _get_class_name(value), "fields": fields}
        case Mapping():
            return {
                "items": [
                    [key, _encode(item, folder, str(key), write_tasks)]
                    for key, item in value.items()
                ]
            }
        case np.ndarray():
            return {"array": value.tolist()}
        case np.generic():
            return value.item()
        case list() | tuple() | range():
            return [_encode(item, folder, label, write_tasks) for item in value]
    return value


def _decode(encoded: Any, folder: Folder) -> Any:
    match encoded:
        case {"table": subdir, "schema": schema}:
            return (folder / subdir).read_table(StructType.fromJson(schema))
        case {"model": subdir, "class": name}:
            return _find_class(name, MLReadable).load((folder / subdir).path)
        case {"class": name, "fields": fields}:
            return _find_class(name, Saveable)(
                **{key: _decode(item, folder) for key, item in fields.items()}
            )
        case {"items": items}:
            return {key: _decode(item, folder) for key, item in items}
        case {"array": values}:
            return np.array(values)
        case list():
            return [_decode(item, folder) for item in encoded]
    return encoded
