"""Row selection that keeps a filter above the columns it tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``df.filter(keep).select(*columns)``, evaluating expensive columns once.

    Catalyst pushes a plain filter below the projection that computes the
    columns it tests, substituting their definitions into the predicate:
    a column parsed from text is then parsed again for every test that
    reads it.  Emitting the kept rows from a generator keeps the test on top
    of the computed columns, so each one is evaluated exactly once.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))
