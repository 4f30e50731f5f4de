"""Predicate pushdown barriers that stop later filters from re-evaluating expensive columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, but prevent downstream filters from inlining the expressions behind `columns`.

    Spark pushes a filter below a projection by copying the projected expression into it, which
    would run a parser's regexes several times per row. It does not do this for generator output.
    Filters on other columns are still pushed down to the scan. The steps before and after also end up
    in separate codegen methods, which keeps those of wide plans small enough for the JVM to compile.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, without re-evaluating computed columns."""
    return with_pushdown_barrier(df, *columns).dropna(subset=list(columns))
