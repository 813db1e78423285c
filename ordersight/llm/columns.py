"""Documents whose further columns can have any name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def apart_from(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the documents while all columns but the used ones have neutral names.

    So no column of the input clashes with those that an operator adds. ``work`` returns the
    columns that it was given, which get their own names back.
    """
    names = [c if c in used else f"kept {i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).toDF(*docs.columns)
