"""Caching within a Python worker. Results never depend on the cache state."""

import sys
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from pricetide.session import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])

T = TypeVar("T")


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker from a broadcast factory and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._shipped = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        """Return this process's instance, building it on first use."""
        state = self._shipped.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]


class MemoizedFunction:
    """Wraps a function on Arrow arrays of distinct strings, caching the result for each string.

    The entire cache is cleared when its strings and results exceed `most_bytes`.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = 64 << 20
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._strings = pa.array([], pa.large_string())
        self._results = compute(self._strings)

    def __call__(self, unique_keys: pa.Array) -> pa.Array:
        cached_keys = self._strings
        results = self._results
        if cached_keys.nbytes + results.nbytes > self._most_bytes:
            cached_keys = cached_keys[:0]
            results = results[:0]
        unique_keys = unique_keys.cast(cached_keys.type)
        input_indices = pc.index_in(cached_keys, unique_keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_keys), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        missing_keys = unique_keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_keys) + np.arange(
            len(missing_keys)
        )
        results = pa.concat_arrays([results, self._compute(missing_keys)])
        self._strings, self._results = (
            pa.concat_arrays([cached_keys, missing_keys]),
            results,
        )
        return results.take(cache_indices)
