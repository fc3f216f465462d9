"""Python functions of one text as Spark column functions, fed by Arrow batches."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: Results that a worker gathers before it passes them on.
_ROWS = 256

_functions: dict[str, Callable] = {}


def _kept(name: str, prepare: Callable[[], Callable]) -> Callable:
    """This worker's function of that name; older ones go first, with all they remember."""
    if name not in _functions:
        _functions.clear()
        _functions[name] = prepare()
    return _functions[name]


def per_value(prepare: Callable[[], Callable], result: DataType) -> Callable[[Column], Column]:
    """A column function that applies ``prepare()``'s result to every value.

    ``prepare`` runs once in each worker, which keeps the result and its caches for the
    tasks that follow. Values arrive as ``None`` where the column is NULL.
    """
    arrow_type, name = to_arrow_type(result), uuid.uuid4().hex

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Caches of many small values hold no cycles, and scanning them again and again
        # would take a third of the time.
        gc.disable()
        try:
            function = _kept(name, prepare)
            for batch in batches:
                for at in range(0, len(batch), _ROWS):
                    yield pa.array([function(value.as_py()) for value in batch.slice(at, _ROWS)],
                                   type=arrow_type)
        finally:
            gc.enable()

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, result)
