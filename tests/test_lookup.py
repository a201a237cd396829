import json

import pytest

from medialoom.functions.responses import response_status
from medialoom.operators.lookup import key_batches, lookup_batched


def _fetch(keys):
    if "slow" in keys:
        raise TimeoutError("read timed out")
    if "boom" in keys:
        raise ValueError("bad gateway")
    return json.dumps({"metadata": [{"deviationid": k} for k in keys]})


@pytest.mark.parametrize("size", [1, 10, 50])
def test_every_key_in_exactly_one_call(spark, size):
    # One hot scope and a small one; repeats and nulls are odd rows.
    data = [("hot", f"K{i:04d}") for i in range(237)] + [("hot", "K0001"), ("hot", None), ("small", "Z")]
    keys = spark.createDataFrame(data, "list string, id string").repartition(5)
    calls = lookup_batched(keys, "id", _fetch, size, endpoint="metadata", scope=["list"]).collect()
    by_list = {}
    for c in calls:
        by_list.setdefault(c["list"], []).append(c)
        assert 1 <= len(c["keys"]) <= size
        assert c["transport_error"] is None
        assert [m["deviationid"] for m in json.loads(c["body"])["metadata"]] == c["keys"]
    hot = sorted(by_list["hot"], key=lambda c: c["batch"])
    assert [k for c in hot for k in c["keys"]] == [f"K{i:04d}" for i in range(237)]
    assert [c["batch"] for c in hot] == list(range(len(hot)))
    assert hot[0]["label"] == f"1-{min(size, 237)}"
    assert [c["keys"] for c in by_list["small"]] == [["Z"]]
    assert len({c["call_id"] for c in calls}) == len(calls)


def test_failed_calls_are_rows(spark):
    keys = spark.createDataFrame([("a",), ("boom",), ("slow",)], "id string")
    out = lookup_batched(keys, "id", _fetch, 1).withColumn("status", response_status())
    got = {r["keys"][0]: (r["transport_error"], r["body"], r["status"]) for r in out.collect()}
    assert got["a"][0] is None and got["a"][2] == "ok"
    assert got["boom"] == ("ValueError: bad gateway", None, "error")
    assert got["slow"] == ("timeout", None, "timeout")


def test_batches_match_a_plain_python_cut(spark):
    ids = [f"{i:03d}" for i in range(95)]
    keys = spark.createDataFrame([(i,) for i in reversed(ids)], "id string").repartition(7)
    got = sorted((r["batch"], r["label"], list(r["keys"])) for r in key_batches(keys, "id", 10).collect())
    want = [(b, f"{b * 10 + 1}-{min(b * 10 + 10, 95)}", ids[b * 10:b * 10 + 10]) for b in range(10)]
    assert got == want


def test_bad_batch_size(spark):
    keys = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(ValueError):
        key_batches(keys, "id", 0)
