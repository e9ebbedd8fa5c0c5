"""Unite spellings of category labels that differ only in case, spacing or Unicode composition."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import WHITESPACE_CLASS, standardize, trim_unicode
from tablelens.operators.profile import q
from tablelens.session import ship_python_code


def _label_keys(forms: pd.Series) -> pd.Series:
    return forms.map(lambda form: unicodedata.normalize("NFC", form.lower()))


def label_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every value of the given text columns as stored, the number of its cells, and the label of its group: the group's most frequent
    form after trimming and joining white space, smallest on ties. Missing cells have no row.

    Cells are counted per value first; only distinct values are compared."""
    ship_python_code()
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).alias("spelling")) for c in columns])))
    counted = (cells.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("cells"))
               .where(standardize(F.col("spelling")).isNotNull()))
    form = F.regexp_replace(trim_unicode("spelling"), f"{WHITESPACE_CLASS}+", " ")
    keyed = (counted.withColumn("form", form)
             .withColumn("key", F.pandas_udf(_label_keys, "string")("form")))
    forms = keyed.groupBy("column_name", "key", "form").agg(F.sum("cells").alias("form_cells"))
    labels = forms.groupBy("column_name", "key").agg(F.min_by("form", F.struct(-F.col("form_cells"), "form")).alias("label"))
    return keyed.join(labels, ["column_name", "key"]).select("column_name", "spelling", "cells", "label")


def unite_labels(df: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with every spelling replaced by its label; all other cells stay. ``spellings`` comes from ``label_spellings`` and should be a
    written table, whose size tells Spark whether it can go to every task. Only spellings that change are joined."""
    changes = spellings.where("spelling != label")
    out = df
    for i, c in enumerate(columns):
        change = changes.where(F.col("column_name") == c).select(F.col("spelling").alias(f"_spelling{i}"), F.col("label").alias(f"_label{i}"))
        out = out.join(change, q(c) == F.col(f"_spelling{i}"), "left")
    return out.select(*[F.coalesce(F.col(f"_label{columns.index(c)}"), q(c)).alias(c) if c in columns else q(c) for c in df.columns])
