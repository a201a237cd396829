"""Crawl planning and field profiles on made-up responses, with rows worked out by hand."""

import datetime as dt
import json

import pytest

from medialoom.operators.json_fields import json_fields


def at(day, hour=0):
    return dt.datetime(2020, 5, day, hour)


def row(k, run, endpoint, scope, when, body, seq=0, timerange=None, offset=None):
    return (k, run, endpoint, scope, seq, timerange, offset, None, when, None if body is not None else "timeout", body)


def page(*ids, has_more=True, total=5000):
    return json.dumps({"has_more": has_more, "estimated_total": total, "results": [{"deviationid": i} for i in ids]})


def test_fields_of_unknown_documents():
    body = ' {"a": {"b": [1, 2.5, null, {"c": "{}"}], "": true}, "a.b": [], "é": [[false]], "a": {}} trailing'
    assert {(f["path"], f["type"], f["n"]) for f in json_fields(body)} == {
        ("a", "object", 2), ("a.b", "array", 2), ("a.b[]", "number", 2), ("a.b[]", "null", 1), ("a.b[]", "object", 1),
        ("a.b[].c", "string", 1), ("a.", "boolean", 1), ("é", "array", 1), ("é[]", "array", 1), ("é[][]", "boolean", 1),
    }
    assert json_fields("{}") == []
    assert len(json_fields('{"a":' * 900 + "1" * 9000 + "}" * 900)) == 900
