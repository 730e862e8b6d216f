"""Bounded samples of labelled rows, tables kept between steps, and Python functions that run once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.session import work_dir


def bounded_sample(rows: DataFrame, key: Column, bound: int) -> DataFrame:
    """About ``bound`` of ``rows`` (all, if there are fewer), chosen by a hash of ``key``.

    The choice depends only on the key and on how many rows there are, so a
    repeated run or a recomputed task picks the same ones.
    """
    total = rows.count()
    if total <= bound:
        return rows
    steps = 1 << 30
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < steps * bound // total)


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared work folder and read back.

    Later steps read the files, so a lost executor costs no more than the
    tasks it was running.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def once(function):
    """A Python function whose result several expressions use, without running it for each of them.

    Spark copies a deterministic call into every expression and filter that
    reads it. Declared otherwise, the call stays where it is.
    """
    return function.asNondeterministic()
