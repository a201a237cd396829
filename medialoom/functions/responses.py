"""Column expressions that classify a landed API response.

A body is a usable document only when it parses as a JSON *object*;
``json_object_keys`` returns NULL for invalid, truncated or non-object text,
so it doubles as the validity test without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error messages of the catalog API that mean "nothing there" or "log in again".
EMPTY_MESSAGES = ("No results for your query", "Resource not found")
UNAUTHORIZED_MESSAGE = "Not authorized"


def body_keys(body: Column | str = "body") -> Column:
    return F.json_object_keys(F.col(body) if isinstance(body, str) else body)


def is_ok(transport_error: str = "transport_error", body: str = "body") -> Column:
    """Transport succeeded and the body is a JSON object without an ``Error`` key."""
    keys = body_keys(body)
    return (
        F.col(transport_error).isNull()
        & keys.isNotNull()
        & ~F.array_contains(keys, "Error")
    )


def response_status(transport_error: str = "transport_error", body: str = "body") -> Column:
    """ok, empty, unauthorized, timeout or error, with exact, case-sensitive tests."""
    te = F.col(transport_error)
    keys = body_keys(body)
    err = F.get_json_object(F.col(body), "$.Error")
    return (
        F.when(te == "timeout", F.lit("timeout"))
        .when(te.isNotNull() | F.col(body).isNull() | keys.isNull(), F.lit("error"))
        .when(
            F.array_contains(keys, "Error"),
            F.when(err.isin(*EMPTY_MESSAGES), F.lit("empty"))
            .when(err == UNAUTHORIZED_MESSAGE, F.lit("unauthorized"))
            .otherwise(F.lit("error")),
        )
        .when(F.array_contains(keys, "error"), F.lit("error"))
        .otherwise(F.lit("ok"))
    )
