"""Row validation before feature assembly.

Assembly fails on a null or NaN input, so rows are checked first and the bad
ones are set aside (quarantined) with a reason instead of failing the job.
Validation is a per-row projection: it never shuffles and it works the same
on a batch table and on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petaline.functions.models import MEASUREMENTS


def invalid_reason(input_cols: Sequence[str] = MEASUREMENTS) -> Column:
    """``'<column> is null'`` or ``'<column> is NaN'`` for the first failing input, else null."""
    branch = None
    for c in input_cols:
        col = F.col(c)
        for test, text in ((col.isNull(), f"{c} is null"), (F.isnan(col), f"{c} is NaN")):
            branch = F.when(test, F.lit(text)) if branch is None else branch.when(test, F.lit(text))
    return branch


def mark_valid(df: DataFrame, input_cols: Sequence[str] = MEASUREMENTS) -> DataFrame:
    """Add ``reason`` (null when valid) and ``valid`` columns."""
    return df.withColumn("reason", invalid_reason(input_cols)).withColumn(
        "valid", F.col("reason").isNull()
    )


def split_valid(df: DataFrame, input_cols: Sequence[str] = MEASUREMENTS) -> tuple[DataFrame, DataFrame]:
    """``(valid rows, invalid rows with reason)``; valid rows keep their columns unchanged."""
    marked = mark_valid(df, input_cols)
    good = marked.where(F.col("valid")).drop("reason", "valid")
    bad = marked.where(~F.col("valid")).drop("valid")
    return good, bad
