"""The fields of JSON documents of unknown shape, and what changed in them."""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

FIELDS = "array<struct<path:string, type:string, n:bigint>>"
DIGESTS = "array<struct<key:string, digest:binary>>"
_TYPES = {list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


class _Object(list):
    """An object as its (key, value) pairs, so that a repeated key counts twice."""


# Numbers needn't be converted, however long they are.
_decoder = json.JSONDecoder(object_pairs_hook=_Object, parse_int=float, parse_float=lambda _: 0.0)


def json_fields(body: str) -> list[dict]:
    """Path, type and count of the values below the top level of a document.

    Keys are joined by dots and ``[]`` stands for the elements of an array.
    The walk keeps its own stack, so nesting may be deep.
    """
    found: Counter = Counter()
    open_values = [(None, _decoder.raw_decode(body.lstrip(" \t\r\n"))[0])]
    while open_values:
        path, value = open_values.pop()
        if path is not None:
            found[path, _TYPES.get(type(value), "object")] += 1
        if isinstance(value, _Object):
            open_values += [(key if path is None else f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    return [{"path": path.encode("utf-8", "replace").decode(), "type": kind, "n": n} for (path, kind), n in found.items()]


def _number(text: str) -> dict:
    """A number by its value: 1, 1.0 and 10e-1 are the same."""
    mantissa, _, exponent = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    short = digits.rstrip("0")
    if not short:
        return {"n": "0"}
    sign = "-" if text.startswith("-") else ""
    return {"n": f"{sign}{short}e{int(exponent or 0) - len(fraction) + len(digits) - len(short)}"}


# Keys get a prefix, so no object looks like a number.
_by_value = json.JSONDecoder(
    object_pairs_hook=lambda pairs: {f"k{key}": value for key, value in pairs}, parse_int=_number, parse_float=_number
)


def json_digests(body: str, field: str) -> list[dict] | None:
    """The keys of the object in ``field`` of a document, each with a digest of its value.

    Equal JSON values have equal digests: blanks, escapes, the order of keys and
    the spelling of numbers make no difference. None if the field holds no object.
    """
    data = _by_value.raw_decode(body.lstrip(" \t\r\n"))[0].get(f"k{field}")
    if not isinstance(data, dict) or "n" in data:
        return None
    return [
        {"key": key[1:].encode("utf-8", "replace").decode(), "digest": hashlib.md5(json.dumps(data[key], sort_keys=True).encode()).digest()}
        for key in sorted(data)
    ]


def _with_column(documents: DataFrame, body: str, name: str, kind: str, read: Callable[[str], list[dict] | None]) -> DataFrame:
    keep = [c for c in documents.columns if c != body]
    schema = StructType([documents.schema[c] for c in keep]).add(name, _parse_datatype_string(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_type(schema[name].dataType)
        for batch in batches:
            yield batch.drop_columns(body).append_column(name, pa.array([read(text.as_py()) for text in batch.column(body)], arrow))

    return documents.mapInArrow(run, schema)


def with_json_fields(documents: DataFrame, body: str = "body") -> DataFrame:
    """The documents with ``fields`` (see ``json_fields``) instead of their
    body, which must hold a JSON object."""
    return _with_column(documents, body, "fields", FIELDS, json_fields)


def with_json_digests(documents: DataFrame, field: str, body: str = "body") -> DataFrame:
    """The documents with ``digests`` (see ``json_digests``) instead of their
    body, which must hold a JSON object."""
    return _with_column(documents, body, "digests", DIGESTS, lambda text: json_digests(text, field))
