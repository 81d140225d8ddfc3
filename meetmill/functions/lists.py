"""Shuffle-free operations on array columns, such as a call's utterances or cues."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    get,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def coalesce_array(items: Column | str) -> Column:
    return coalesce(items, array())


def group_consecutive(items: Column, field: str) -> Column:
    """Split an array of structs into runs of consecutive elements with the same ``field`` value."""

    def split_into_runs(elements: Column) -> Column:
        def index_if_run_start(element: Column, index: Column) -> Column:
            return when(
                (index == 0)
                | ~element[field].eqNullSafe(get(elements, index - 1)[field]),
                index,
            )

        def extract_run(starts: Column, run_index: Column) -> Column:
            end_index = coalesce(get(starts, run_index + 1), size(elements)) - 1
            # slice() would copy the whole array for every run.
            return transform(
                sequence(starts[run_index], end_index), lambda index: elements[index]
            )

        start_indices = array_compact(transform(elements, index_if_run_start))
        return bind(
            start_indices,
            lambda starts: transform(
                starts, lambda _, run_index: extract_run(starts, run_index)
            ),
        )

    return bind(items, split_into_runs)


def group_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Group an array into ``(first_seq, key, items)`` structs, keeping groups and their items in order of appearance."""

    def add_key(item: Column, seq: Column) -> Column:
        return struct(key(item).alias("key"), seq.alias("seq"), item.alias("item"))

    def build_group(run: Column) -> Column:
        return struct(
            run[0]["seq"].alias("first_seq"),
            run[0]["key"].alias("key"),
            run["item"].alias("items"),
        )

    return sort_array(
        transform(
            group_consecutive(sort_array(transform(items, add_key)), "key"), build_group
        )
    )
