"""Spark's Arrow calls, with the input of a task read a little ahead on a second thread.

Spark keeps sending input to a worker that is waiting to hand over its output. When both are
large, both directions of the local TCP connection fill up, and on some Linux kernels it never
recovers: the task hangs without an error. Reading on while the task waits clears that state.
"""

import threading
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

MAX_READ_AHEAD_BYTES = 64 << 20
_PATIENCE_SECONDS = 0.5


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """``DataFrame.mapInArrow``, reading ahead."""
    return rows.mapInArrow(lambda batches: run_with_prefetch(function, batches), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """``groupBy(keys).applyInArrow`` in the form that streams each group's batches."""

    def over_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return function(batches)

    return rows.groupBy(*keys).applyInArrow(over_group, schema)


def batch_udf(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """``arrow_udf`` for a function of one Arrow array per argument, reading ahead."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def apply(arrays: pa.Array | tuple[pa.Array, ...]) -> pa.Array:
            return function(*arrays) if isinstance(arrays, tuple) else function(arrays)

        def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return run_with_prefetch(lambda items: map(apply, items), batches)

        over_batches.__name__ = function.__name__
        return F.arrow_udf(over_batches, return_type)

    return decorate


def run_with_prefetch(
    function: Callable[[Iterator], Iterator[T]], items: Iterator
) -> Iterator[T]:
    """``function(items)``, with the items, or the failure to read them, fetched by another thread.

    That thread stays one item ahead. Only while a result is waiting to be taken does it fetch
    more, slowly, and never once it holds ``MAX_READ_AHEAD_BYTES``.
    """
    fetched = deque()
    changed = threading.Condition()
    handing_over = threading.Event()

    def offer(item: object) -> None:
        with changed:
            fetched.append(item)
            changed.notify_all()

    def wait_for_room() -> None:
        with changed:
            while not changed.wait_for(lambda: not fetched, _PATIENCE_SECONDS):
                if (
                    handing_over.is_set()
                    and sum(map(_size, fetched)) < MAX_READ_AHEAD_BYTES
                ):
                    return

    def fetch() -> None:
        try:
            for item in items:
                offer(item)
                wait_for_room()
            offer(None)
        except BaseException as failure:
            offer(failure)

    def take() -> Iterator:
        while True:
            with changed:
                changed.wait_for(lambda: fetched)
                item = fetched.popleft()
                changed.notify_all()
            if item is None:
                return
            if isinstance(item, BaseException):
                raise item
            yield item

    threading.Thread(target=fetch, daemon=True).start()
    for result in function(take()):
        handing_over.set()
        yield result
        handing_over.clear()


def _size(item: pa.RecordBatch | pa.Array | tuple[pa.Array, ...]) -> int:
    return sum(map(_size, item)) if isinstance(item, tuple) else item.nbytes
