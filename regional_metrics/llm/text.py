"""Shared pieces of the text operators: Arrow functions over texts and a bounded memo."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space and the ASCII control characters tab to carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"

ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
               "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
               "array<string>": pa.list_(pa.string())}


#: Applications that have this package on their workers.
SHIPPED: set[str] = set()


def ship_package() -> None:
    """Give the active session's workers this package, once per application.

    Tasks import it, so that what a worker process remembers outlives a task.
    """
    context = SparkSession.active().sparkContext
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if context.applicationId in SHIPPED or not os.path.isdir(package):
        return
    parent, name = os.path.split(package)
    context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), name), "zip", parent, name))
    SHIPPED.add(context.applicationId)


class Memo(dict):
    """A dict that computes missing values and starts afresh when it holds ``limit`` of them.

    Looked up through ``__getitem__``, so ``map(memo.__getitem__, words)`` runs
    Python code for new words only.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def text_function(fields: dict[str, str], rows: Callable[[list[str | None]], Iterable[tuple]]) -> Callable[[Column], Column]:
    """An Arrow function from a text column to a struct with ``fields`` (name to type).

    ``rows`` gets the texts of one Arrow batch and returns one tuple for each.
    """
    ship_package()
    names = list(fields)

    def run(texts: pa.Array) -> pa.Array:
        columns = list(zip(*rows(texts.to_pylist()))) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(values, type=ARROW_TYPES[fields[name]])
                                           for name, values in zip(names, columns)], names=names)

    return F.arrow_udf(run, returnType=", ".join(f"{name} {kind}" for name, kind in fields.items()))


def batches(texts: Iterable[str | None], size: int = 1 << 20) -> Iterable[list[str]]:
    """The texts in lists of about ``size`` characters, so that work on many at once stays small. Null becomes empty."""
    batch, chars = [], 0
    for text in texts:
        batch.append(text or "")
        chars += len(batch[-1])
        if chars >= size:
            yield batch
            batch, chars = [], 0
    yield batch
