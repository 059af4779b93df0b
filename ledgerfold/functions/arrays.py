"""Array expressions that handle null and empty arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    concat,
    count_if,
    get,
    isnull,
    lit,
    size,
    sort_array,
    when,
)


def first_element(array: Column | str, default: object = None) -> Column:
    """Return the first element, or ``default`` for a null or empty array. A null first element stays null."""
    return when(size(array) > 0, get(array, 0)).otherwise(lit(default))


def collect_sorted(column: str) -> Column:
    """Aggregate a group's values into an ascending array. Unlike ``collect_list``, keeps nulls, sorted last."""
    nulls = array_repeat(lit(None), count_if(isnull(column)).cast("int"))
    return concat(sort_array(collect_list(column)), nulls)
