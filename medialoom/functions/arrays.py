"""Array and map expressions used by the flatteners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pluck(arr: Column | str, field: str) -> Column:
    """Field of every struct, in order; [] stays [] and NULL stays NULL."""
    return F.transform(_c(arr), lambda x: x[field])


def single_or_null(arr: Column | str) -> Column:
    """The first element, NULL when the array is empty or NULL."""
    return F.get(_c(arr), 0)


def size_or_zero(arr: Column | str) -> Column:
    return F.coalesce(F.array_size(_c(arr)), F.lit(0)).cast("bigint")


def count_where(arr: Column | str, pred) -> Column:
    return F.coalesce(F.array_size(F.filter(_c(arr), pred)), F.lit(0)).cast("bigint")


def map_get_or(m: Column | str, key: str, default=0) -> Column:
    return F.coalesce(F.try_element_at(_c(m), F.lit(key)), F.lit(default))
