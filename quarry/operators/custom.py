"""User-defined map and reduce functions over tables.

``flat_map_records`` calls a Python function once per (key, value) record and
lets it emit zero or more rows; records travel to Python in Arrow batches.
``map_reduce`` sends what a map function emits to a user's ``Reducer``, whose
result can have any type. Map tasks fold values into states before the shuffle,
so a hot key sends a few states per input partition, never one row per record,
and the reduce side holds one batch plus one state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pickle
import re
import sys
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so jobs run
# without installing the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Mapper = Callable[[object, object], Iterable[tuple]]


class Reducer(NamedTuple):
    """How all values of a key become one row.

    ``add(state, value)`` takes up a value (``state`` is None at first), ``merge(a, b)``
    joins two states and ``finish(key, state)`` returns the row. The order of values
    and how they are split into states must not matter.
    """

    add: Callable[[object, object], object]
    merge: Callable[[object, object], object]
    finish: Callable[[object, object], tuple]


def flat_map_records(df: DataFrame, mapper: Mapper, schema: T.StructType, key_col: str = "key",
                     value_col: str = "value") -> DataFrame:
    """Rows ``mapper(key, value)`` emits for every record, with the given schema."""
    names = schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: list[tuple] = []
            for k, v in zip(pdf[key_col].tolist(), pdf[value_col].tolist()):
                out.extend(mapper(k, v))
            yield pd.DataFrame.from_records(out, columns=names)

    return df.select(key_col, value_col).mapInPandas(run, schema)


def _combine(mapper: Mapper, reducer: Reducer, max_keys: int):
    """Maps records and folds what they emit into one state per key."""

    def packed(states: dict) -> pd.DataFrame:
        return pd.DataFrame({"key": list(states), "state": [pickle.dumps(state) for state in states.values()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for pdf in batches:
            for record in zip(pdf["key"].tolist(), pdf["value"].tolist(), strict=True):
                for key, value in mapper(*record):
                    states[key] = reducer.add(states.get(key), value)
                if len(states) >= max_keys:
                    yield packed(states)
                    states = {}
        if states:
            yield packed(states)

    return run


def _finish(reducer: Reducer, names: list[str]):
    """Merges the states of each key, which come one after another, into its result row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state, started = None, None, False
        for pdf in batches:
            done = []
            for next_key, packed in zip(pdf["key"].tolist(), pdf["state"].tolist(), strict=True):
                new = pickle.loads(packed)
                if started and next_key == key:
                    state = reducer.merge(state, new)
                    continue
                if started:
                    done.append(reducer.finish(key, state))
                key, state, started = next_key, new, True
            if done:
                yield pd.DataFrame.from_records(done, columns=names)
        if started:
            yield pd.DataFrame.from_records([reducer.finish(key, state)], columns=names)

    return run


def map_reduce(df: DataFrame, mapper: Mapper, reducer: Reducer, schema: T.StructType,
               key_col: str = "key", value_col: str = "value", combine_keys: int = 200_000) -> DataFrame:
    """Rows of ``schema``, one for each key that ``mapper(key, value)`` emits in (key, value) pairs.

    The first field of ``schema`` has the type of the keys. Each map task keeps one
    state per key and hands them on whenever it holds ``combine_keys`` keys, so a key
    sends at most a few states per input partition to the reduce side.
    """
    records = df.select(F.col(key_col).alias("key"), F.col(value_col).alias("value"))
    state = T.StructType([T.StructField("key", schema[0].dataType), T.StructField("state", T.BinaryType())])
    partial = records.mapInPandas(_combine(mapper, reducer, combine_keys), state)
    return partial.repartition("key").sortWithinPartitions("key").mapInPandas(_finish(reducer, schema.names), schema)


def word_count_mapper(key, value) -> list[tuple]:
    """Word-count map function: (key, word, count) for each distinct lower-cased
    token of the value, split on runs of space, tab, LF, CR and FF."""
    counts: dict[str, int] = {}
    for word in _split_words(value):
        counts[word] = counts.get(word, 0) + 1
    return [(key, w, c) for w, c in counts.items()]


def word_pairs_mapper(key, value) -> list[tuple]:
    """Word-count map function emitting (word, count) pairs of one record."""
    return [(w, c) for _, w, c in word_count_mapper(key, value)]


def _sum(total: int | None, n: int) -> int:
    return n if total is None else total + n


SUM = Reducer(add=_sum, merge=_sum, finish=lambda key, total: (key, total))


def _add_to_profile(profile: tuple | None, n: int) -> tuple:
    return _merge_profiles(profile, (1, n, n)) if profile else (1, n, n)


def _merge_profiles(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1], max(a[2], b[2])


# How many values a key has, their mean and the highest.
PROFILE = Reducer(
    add=_add_to_profile,
    merge=_merge_profiles,
    finish=lambda key, profile: (key, profile[0], profile[1] / profile[0], profile[2]),
)


def _split_words(value) -> list[str]:
    if value is None:
        return []
    return re.findall(r"[^ \t\n\r\f]+", str(value).lower())
