"""Helpers for passing input columns through an operator without name collisions with its working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORIGINAL_PREFIX = "row:"


def stash_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Prefix the input column names to avoid collisions, and append the given working columns."""
    return rows.select("*", *columns.values()).toDF(
        *(_ORIGINAL_PREFIX + name for name in rows.columns), *columns
    )


def stashed_column(name: str) -> Column:
    """Return a column stashed by :func:`stash_columns`, given its original name."""
    return F.col("`{}`".format((_ORIGINAL_PREFIX + name).replace("`", "``")))


def restore_columns(rows: DataFrame, **changed: Column) -> DataFrame:
    """Restore the stashed columns. Each ``changed`` column replaces the one with the same name or is appended."""
    columns = []
    for name in _get_stashed_names(rows):
        lower_name = name.lower()
        columns.append(
            changed.pop(lower_name).alias(lower_name)
            if lower_name in changed
            else stashed_column(name).alias(name)
        )
    return rows.select(*columns, *_alias_columns(changed))


def duplicate_row_number(rows: DataFrame) -> Column:
    """Return the 1-based row number within each ``identity``, ordered by the stashed columns other than ``text``."""
    sort_key = F.struct(
        *(
            stashed_column(name)
            for name in _get_stashed_names(rows)
            if name.lower() != "text"
        )
    )
    return F.row_number().over(
        Window.partitionBy("identity").orderBy(sort_key.cast("string"))
    )


def select_before_explode(rows: DataFrame, **columns: Column) -> DataFrame:
    """Evaluate columns before an ``explode``. Spark would defer a plain ``select`` and recompute it per element."""
    return rows.select(F.inline(F.array(F.struct(*_alias_columns(columns)))))


def row_key() -> Column:
    """Return a non-null hash of ``doc_id`` and ``text``. Including the id spreads duplicate texts across keys."""
    return F.xxhash64("doc_id", "text")


def normalize_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``. Other values are ignored, and conflicts resolve to 0."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col(column).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.min(column).cast("int").alias("label"))


def _get_stashed_names(rows: DataFrame) -> list[str]:
    return [
        name.removeprefix(_ORIGINAL_PREFIX)
        for name in rows.columns
        if name.startswith(_ORIGINAL_PREFIX)
    ]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
