"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating them once even if they are filtered on later.

    After ``withColumn``, Spark inlines the expression into every predicate that references it, so
    a parse may run four or five times per row. Predicates on a generator's output are not pushed
    below the generator, while predicates on other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(computed)))
