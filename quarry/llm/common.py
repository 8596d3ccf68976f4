"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from quarry.session import stored


__all__ = ["WordRecords", "free_name", "let", "per_worker", "stored", "text_key", "with_field"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until ``df`` has no such column (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_field(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema, StructField(name, kind)])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> Column:
    """128 bits that stand for a text: rows with equal texts share them, whatever their ids are."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("second"), text).alias("b"))


class WordRecords(dict):
    """Words and a numpy record for each, made when a word is first seen and then remembered.

    ``make`` returns the record as bytes of ``dtype``, or nothing for words to
    leave out. Once about 150 MB are filled, a worker starts afresh.
    """

    def __init__(self, make: Callable[[bytes | str], bytes], dtype: np.dtype | list):
        super().__init__()
        self.make, self.dtype = make, np.dtype(dtype)
        self.room = 150_000_000 // (200 + self.dtype.itemsize)

    def __missing__(self, word: bytes | str) -> bytes:
        if len(self) >= self.room:
            self.clear()
        record = self.make(word)
        if len(word) < 100:
            self[word] = record
        return record

    def of(self, words: list[bytes] | list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), self.dtype)


_kept: dict[str, object] = {}


def per_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returned the first time this Python worker asked for ``name``; only the latest name is kept."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]
