"""DataFrame helpers for schema enforcement, unions, deduplication and diffs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Raise ``ValueError`` if any are missing."""
    dtypes = dict(df.dtypes)
    if missing := set(schema) - set(dtypes):
        raise ValueError(f"Declared columns are missing: {', '.join(sorted(missing))}")
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if dtypes[name] == sql_type
                else f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            )
            for name, sql_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_columns).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a one-based row number in ``position``.

    Spark applies the limit in each map task before the shuffle, so even a hot key shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_cols``. Null versions rank lowest."""
    return top_per_key(df, keys, [F.desc(name) for name in version_cols], 1).drop(
        "position"
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows present in only one of two keyed tables, with ``change`` set to -1 if removed or 1 if added.

    An update appears as both a removal and an addition. The comparison is null-safe.
    """
    signed_rows = before.withColumn("change", F.lit(-1)).unionByName(
        after.withColumn("change", F.lit(1))
    )
    return (
        signed_rows.groupBy(*before.columns)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
