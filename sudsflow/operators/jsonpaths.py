"""Paths and kinds of all values in JSON text of any depth."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of parsed values; every other type is a number.
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
INVALID = frozenset([("", "invalid")])


def _members(pairs: list[tuple[str, object]]) -> dict[str, object]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object names a key twice")
    return members


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_members, parse_constant=_refuse)


def json_paths(text: str | None) -> frozenset[tuple[str, str]]:
    """The distinct ``(path, kind)`` of every key below the JSON object in ``text``."""
    try:
        value = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        value = None
    if not isinstance(value, dict):
        return INVALID
    found, waiting = set(), [("", value)]
    while waiting:
        path, holder = waiting.pop()
        if isinstance(holder, dict):
            inner = [(f"{path}.{key}" if path else key, item) for key, item in holder.items()]
        else:
            inner = [(f"{path}[]", item) for item in holder]
        found.update((below, KINDS.get(type(item), "number")) for below, item in inner)
        waiting.extend((below, item) for below, item in inner if isinstance(item, (dict, list)))
    return frozenset(found)


def with_json_paths(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the distinct ``(path, kind)`` of every key below the JSON object in ``text``.

    Elements of an array have its path and ``[]``. Text that isn't a JSON object, or names a key twice in one object,
    has the one path '' of kind ``invalid``. Each text is parsed once.
    """

    @F.arrow_udf("array<struct<path: string, kind: string>>")
    def paths(texts: pa.Array) -> pa.Array:
        # texts with the same keys and kinds share one list
        lists: dict[frozenset[tuple[str, str]], int] = {}
        places = [lists.setdefault(json_paths(value), len(lists)) for value in texts.to_pylist()]
        # half a surrogate pair, which JSON can escape, has no UTF-8
        known = [{(path.encode("utf-8", "replace").decode(), kind) for path, kind in found} for found in lists]
        listed = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string())]))
        return pa.array([[{"path": path, "kind": kind} for path, kind in found] for found in known], listed).take(pa.array(places, pa.int64()))

    return rows.withColumn(name, paths(F.col(text)))
