"""Validation of clean rows against what the stored table accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from livearrivals.schema import CLEAN_COLUMNS, TEXT_LIMITS


def missing_any() -> Column:
    """True when any of the nine prediction columns is NULL."""
    return F.greatest(*[F.col(c).isNull() for c in CLEAN_COLUMNS])


def too_long_any() -> Column:
    """True when some text exceeds its limit in Unicode code points."""
    return F.coalesce(
        F.greatest(*[F.char_length(F.col(c)) > F.lit(n) for c, n in TEXT_LIMITS.items()]),
        F.lit(False),
    )


def reject_reason() -> Column:
    """NULL for a valid row, else the failed tests, e.g. ``missing towards``."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in CLEAN_COLUMNS]
    reasons += [
        F.when(F.char_length(F.col(c)) > F.lit(n), F.lit(f"{c} longer than {n}"))
        for c, n in TEXT_LIMITS.items()
    ]
    text = F.concat_ws("; ", *reasons)
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def validate_rows(rows: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and ``valid`` (true exactly when no test failed).

    Empty text and the text ``null`` are values, not NULLs.
    """
    with_reason = rows.withColumn("reject_reason", reject_reason())
    return with_reason.withColumn("valid", F.col("reject_reason").isNull())


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reject_reason``); neither stops the job."""
    checked = validate_rows(rows)
    valid = checked.where(F.col("valid")).drop("valid", "reject_reason")
    rejected = checked.where(~F.col("valid")).drop("valid")
    return valid, rejected
