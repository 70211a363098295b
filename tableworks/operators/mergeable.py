"""User-written aggregates that Spark can compute in parts.

An aggregate is an object with four methods and a result type.  Each task folds
its rows into one state per group; only the states are shuffled, merged and
finished.  A group with a third of all rows thus costs one state per task.

    class Longest:
        result = "int"
        def start(self): return 0
        def update(self, state, words): return max(state, pc.max(pc.utf8_length(words)).as_py() or 0)
        def merge(self, state, other): return max(state, other)
        def finish(self, state): return state

    register_mergeable("longest", Longest())
    aggregate_by_name(lines, ["author"], {"longest_word": ("longest", "word")})

With very many small groups, the calls for each group take most of the time.
``MergeableColumns`` has the same four methods, but each call handles all groups
of a batch, whose states form an Arrow column.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class Mergeable(Protocol):
    """An aggregate in parts; states may be any picklable value."""

    result: str  # SQL type of what finish returns

    def start(self) -> Any:
        """The state of no rows."""

    def update(self, state: Any, *columns: pa.Array) -> Any:
        """The state with some rows of one group added; may be called any number of times, in any order of rows."""

    def merge(self, state: Any, other: Any) -> Any:
        """The state of both states' rows together."""

    def finish(self, state: Any) -> Any:
        """The result for all rows of a group."""


class MergeableColumns(Protocol):
    """An aggregate in parts for all groups of a batch at once.

    ``group`` tells for each row which of ``states`` it belongs to; it ascends.
    """

    result: str  # SQL type of what finish returns
    state: str  # SQL type of a state

    def start(self, groups: int) -> pa.Array:
        """As many states of no rows."""

    def update(self, states: pa.Array, group: np.ndarray, *columns: pa.Array) -> pa.Array:
        """The states with some rows added."""

    def merge(self, states: pa.Array, group: np.ndarray, others: pa.Array) -> pa.Array:
        """The states with other states of the same groups merged in."""

    def finish(self, states: pa.Array) -> pa.Array | list:
        """The result of each group."""


class _EachGroup:
    """Lets a ``Mergeable`` handle the groups of a batch one after another; its states travel pickled."""

    state = "binary"

    def __init__(self, aggregate: Mergeable):
        self.aggregate, self.result = aggregate, aggregate.result

    def start(self, groups: int) -> pa.Array:
        return pa.array([pickle.dumps(self.aggregate.start())] * groups, pa.binary())

    def update(self, states: pa.Array, group: np.ndarray, *columns: pa.Array) -> pa.Array:
        return self._folded(states, group, lambda state, at, n: self.aggregate.update(state, *(c.slice(at, n) for c in columns)))

    def merge(self, states: pa.Array, group: np.ndarray, others: pa.Array) -> pa.Array:
        def merged(state: Any, at: int, n: int) -> Any:
            return reduce(self.aggregate.merge, map(pickle.loads, others.slice(at, n).to_pylist()), state)

        return self._folded(states, group, merged)

    def finish(self, states: pa.Array) -> list:
        return [self.aggregate.finish(pickle.loads(s)) for s in states.to_pylist()]

    def _folded(self, states: pa.Array, group: np.ndarray, fold: Callable[[Any, int, int], Any]) -> pa.Array:
        out = states.to_pylist()
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for at, n in zip(starts.tolist(), np.diff(np.append(starts, len(group))).tolist()):
            out[group[at]] = pickle.dumps(fold(pickle.loads(out[group[at]]), at, n))
        return pa.array(out, pa.binary())


_NAMED: dict[str, MergeableColumns] = {}


def register_mergeable(name: str, aggregate: Mergeable | MergeableColumns) -> None:
    """Make ``aggregate`` callable as ``name``, in place of any earlier one."""
    _NAMED[name] = aggregate if hasattr(aggregate, "state") else _EachGroup(aggregate)


def _firsts(keys: Sequence[pa.Array]) -> np.ndarray:
    """Which rows begin a run of equal keys."""
    change = np.zeros(len(keys[0]), dtype=bool)
    change[0] = True
    for column in keys:
        codes = column.dictionary_encode(null_encoding="encode").indices.to_numpy()
        change[1:] |= codes[1:] != codes[:-1]
    return change


def _fold(aggregates: Sequence[MergeableColumns], keys: int, add: Callable, last: Callable, schema: T.StructType):
    """Fold each run of equal keys into one state per aggregate; rows arrive in order of the keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(schema)

        def packed(names: list[pa.Array], states: list[pa.Array]) -> pa.RecordBatch:
            columns = [*names, *map(last, aggregates, states)]
            return pa.record_batch([c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

        # The last group of a batch may go on in the next one: its keys and states, of one row each.
        held: tuple[list[pa.Array], list[pa.Array]] | None = None
        for batch in batches:
            if not len(batch):
                continue
            names = batch.columns[:keys]
            if held:
                names = [pa.concat_arrays(pair) for pair in zip(held[0], names)]
            first = _firsts(names)
            group, groups = np.cumsum(first) - 1, int(first.sum())
            if held:
                states = [pa.concat_arrays([s, a.start(groups - 1)]) for a, s in zip(aggregates, held[1])]
                group = group[1:]
            else:
                states = [a.start(groups) for a in aggregates]
            states = add(states, group, batch.columns[keys:])
            names = [c.take(pa.array(np.flatnonzero(first))) for c in names]
            if groups > 1:
                yield packed([c[:-1] for c in names], [s[:-1] for s in states])
            held = [c[-1:] for c in names], [s[-1:] for s in states]
        if held:
            yield packed(*held)

    return run


def aggregate_by_name(df: DataFrame, keys: Sequence[str], calls: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Group by ``keys`` and compute registered aggregates: each of ``calls`` maps a result column to a name and its columns.

    Null keys form groups like any other value.  An empty table gives no row.
    """
    aggregates = [_NAMED[name] for name, *_ in calls.values()]
    wanted = [columns for _, *columns in calls.values()]
    bounds = np.cumsum([0, *map(len, wanted)]).tolist()
    groups = [F.col(f"`{k}`") for k in keys]
    rows = df.select(*groups, *(F.col(f"`{c}`").alias(f"value_{i}") for i, c in enumerate(c for columns in wanted for c in columns)))

    def update(states: list[pa.Array], group: np.ndarray, columns: list[pa.Array]) -> list[pa.Array]:
        return [a.update(s, group, *columns[i:j]) for a, s, i, j in zip(aggregates, states, bounds, bounds[1:])]

    def merge(states: list[pa.Array], group: np.ndarray, columns: list[pa.Array]) -> list[pa.Array]:
        return [a.merge(s, group, others) for a, s, others in zip(aggregates, states, columns)]

    key_fields = rows.schema.fields[: len(keys)]
    parts = T.StructType([*key_fields, *(T.StructField(c, T._parse_datatype_string(a.state)) for c, a in zip(calls, aggregates))])
    whole = T.StructType([*key_fields, *(T.StructField(c, T._parse_datatype_string(a.result)) for c, a in zip(calls, aggregates))])
    states = rows.sortWithinPartitions(*groups).mapInArrow(_fold(aggregates, len(keys), update, lambda _, s: s, parts), parts)
    dealt = states.repartition(*groups).sortWithinPartitions(*groups)
    return dealt.mapInArrow(_fold(aggregates, len(keys), merge, lambda a, s: a.finish(s), whole), whole)
