"""Distinct, collated, ordered label lists per group.

The equivalent of ``GROUP_CONCAT(DISTINCT label ORDER BY label SEPARATOR ', ')``
under a case-, accent- and trailing-space-insensitive collation.  Labels are
first reduced per (group, folded label) - a shuffle spread over all distinct
labels, combined map-side - keeping the binary-smallest spelling of each
fold.  Only then are a group's distinct labels gathered, sorted by fold and
joined; that final list is exactly the output value, so no group gathers more
than it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitrelay.functions.text import fold


def distinct_list_agg(
    df: DataFrame,
    group_cols: list[str],
    label_col: str,
    out_col: str,
    separator: str = ", ",
    fold_col: str | None = None,
) -> DataFrame:
    """One row per group of ``df`` with its distinct labels joined by ``separator``.

    NULL labels are ignored; a group whose labels are all NULL gets NULL.
    NULL group keys form their own group.  Sorting is by the folded label in
    code-point order, the spelling shown is the smallest one of each fold.
    Pass ``fold_col`` when the fold was computed upstream (for example once
    per catalogue entry before a join), so it is not recomputed per row.
    """
    folded = F.col(fold_col) if fold_col else fold(label_col)
    per_fold = (
        df.select(*group_cols, F.col(label_col).alias("_label"), folded.alias("_fold"))
        .groupBy(*group_cols, "_fold")
        .agg(F.min("_label").alias("_label"))
    )
    gathered = per_fold.groupBy(*group_cols).agg(
        F.collect_list(
            F.when(F.col("_label").isNotNull(), F.struct("_fold", "_label"))).alias("_items"))
    labels = F.transform(F.array_sort("_items"), lambda item: item["_label"])
    return gathered.select(
        *group_cols,
        F.when(F.size("_items") > 0, F.array_join(labels, separator)).alias(out_col))
