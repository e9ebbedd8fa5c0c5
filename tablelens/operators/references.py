"""Find columns that refer to a key of a table, from the values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.operators.profile import q
from tablelens.session import write_and_reread

# Percentage of a column's cells that must hold a value of the key.
REFERENCE_PCT = 95


def column_values(tables: dict[str, DataFrame]) -> DataFrame:
    """How many cells hold each value (null too) of every text and bigint column; whole repeated rows count once."""
    parts = []
    for name, table in tables.items():
        cells = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type"),
                          q(f.name).cast("string").alias("value"))
                 for f in table.schema.fields if isinstance(f.dataType, (T.StringType, T.LongType))]
        if cells:
            parts.append(table.distinct().select(F.inline(F.array(*cells))))
    return reduce(DataFrame.unionAll, parts).groupBy("table_name", "column_name", "type", "value").agg(F.count(F.lit(1)).alias("cells"))


def references(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column whose non-null cells hold values of a key (a column without nulls or repeats) of the same type, in at least
    95 of 100 cells, and what the key lacks.

    All columns meet once per value. A value's group has at most one row per column of the schema, however often the value occurs."""
    values = write_and_reread(column_values(tables))
    place = F.struct("table_name", "column_name")
    columns = values.groupBy(place.alias("column")).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("cells"))), F.lit(0)).alias("filled"), F.count("value").alias("values"),
        (F.count_if(F.col("value").isNull() | (F.col("cells") > 1)) == 0).alias("is_key"))
    # One row per column of the schema.
    columns = write_and_reread(columns)
    keys = columns.where("is_key").select(F.col("column.*"), F.lit(True).alias("is_key"))
    holders = (values.where(F.col("value").isNotNull()).join(F.broadcast(keys), ["table_name", "column_name"], "left")
               .groupBy("type", "value").agg(
                   F.collect_list(F.struct(place.alias("column"), "cells")).alias("holders"),
                   F.collect_list(F.when(F.col("is_key"), place)).alias("keys")))
    met = (holders.where(F.size("keys") > 0).select(F.explode("keys").alias("key"), "holders").select("key", F.inline("holders"))
           .where(F.col("key") != F.col("column")).groupBy("column", "key")
           .agg(F.sum("cells").alias("found"), F.count(F.lit(1)).alias("found_values")))
    return (met.join(F.broadcast(columns), "column").where(F.col("found") * 100 >= F.col("filled") * REFERENCE_PCT)
            .select("column.*", F.col("key.table_name").alias("key_table"), F.col("key.column_name").alias("key_column"), "filled",
                    (F.col("filled") - F.col("found")).alias("dangling"), (F.col("values") - F.col("found_values")).alias("dangling_values")))
