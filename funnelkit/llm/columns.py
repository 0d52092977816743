"""Keeping a table's own columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def beside_own_columns(docs: DataFrame, used: Collection[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """work(docs) with exactly the columns of docs, those outside `used` unchanged whatever names work gives to its own.

    work must hand on columns that it does not know.
    """
    held = {name: f"_held_{i}" for i, name in enumerate(docs.columns) if name not in used}
    done = work(docs.withColumnsRenamed(held))
    return done.select(*[F.col(held.get(name, name)).alias(name) for name in docs.columns])
