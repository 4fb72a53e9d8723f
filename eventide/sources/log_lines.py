"""Parsing raw log lines into typed interactions.

A line is ``<user_a> <user_b> <epoch seconds> <type>`` separated by single
spaces.  Splitting drops trailing empty fields (trailing spaces), so a line
needs at least four fields; further fields are ignored and the fourth, which
may be empty, is the type exactly as written.  Fields one and two must be
ASCII decimal integers (optional sign, leading zeros allowed) that fit 32
bits, field three one that fits 64 bits.

The first rule a line breaks is its quarantine reason, checked in this
order: ``fields``, ``user_a``, ``user_b``, ``ts_s``.  Everything is a
built-in column expression, so parsing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarantine reasons, in the order the checks run.
REASON_FIELDS = "fields"
REASON_USER_A = "user_a"
REASON_USER_B = "user_b"
REASON_TS = "ts_s"

# ``\\z`` and not ``$``, which also matches before a final line terminator.
_INTEGER = r"\A[+-]?[0-9]+\z"


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add user_a, user_b, ts_s, type (null unless valid) and ``reason`` (null when valid)."""
    # rtrim strips trailing spaces only (not tabs): the trailing empty fields
    parts = F.split(F.rtrim(F.col(value_col)), " ", -1)
    f1, f2, f3 = (_field(F.col("_parts"), i) for i in range(3))

    def number(text: Column, kind: str) -> Column:
        return F.when(text.rlike(_INTEGER), text.try_cast(kind))

    staged = lines.withColumn("_parts", parts).select(
        "*",
        number(f1, "int").alias("_a"),
        number(f2, "int").alias("_b"),
        number(f3, "bigint").alias("_t"),
    )
    reason = (
        F.when(F.size("_parts") < 4, F.lit(REASON_FIELDS))
        .when(F.col("_a").isNull(), F.lit(REASON_USER_A))
        .when(F.col("_b").isNull(), F.lit(REASON_USER_B))
        .when(F.col("_t").isNull(), F.lit(REASON_TS))
    )
    valid = reason.isNull()
    return staged.select(
        *[c for c in lines.columns],
        F.when(valid, F.col("_a")).alias("user_a"),
        F.when(valid, F.col("_b")).alias("user_b"),
        F.when(valid, F.col("_t")).alias("ts_s"),
        F.when(valid, _field(F.col("_parts"), 3)).alias("type"),
        reason.alias("reason"),
    )


TYPED_COLUMNS = ("line_id", "user_a", "user_b", "ts_s", "type")


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed interactions keyed by line_id."""
    return parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with the first rule they break."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "value", "reason")


def as_interactions(typed: DataFrame) -> DataFrame:
    """Typed lines as interactions, arrival order taken from line_id."""
    return typed.select(F.col("line_id").alias("seq"), "user_a", "user_b", "ts_s", "type")


def valid_prefix(parsed: DataFrame) -> DataFrame:
    """Valid lines before the first invalid one, as a reader that stops there would see.

    The cut-off is a scalar subquery (one small aggregate); no row moves to
    the driver.
    """
    first_bad = parsed.where(F.col("reason").isNotNull()).agg(F.min("line_id")).scalar()
    limit = F.coalesce(first_bad, F.lit(2**63 - 1))
    return typed_lines(parsed.where(F.col("line_id") < limit))


def strict_lines(parsed: DataFrame) -> DataFrame:
    """Typed lines, failing the job on the first invalid line met.

    The check is a filter, so it runs for every row whatever the caller
    selects, and the error names the offending line.  A failed write commits
    nothing.
    """
    message = F.concat(
        F.lit("invalid log line "),
        F.col("line_id").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit("): "),
        F.substring(F.col("value"), 1, 200),
    )
    checked = parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return checked.select(*TYPED_COLUMNS)


def validation_summary(parsed: DataFrame) -> DataFrame:
    """Per source file: lines, valid lines and invalid lines."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_invalid"),
    )


def parse_log(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Typed lines under an error policy.

    * ``"fail"``: evaluating the result raises on the first invalid line met;
    * ``"stop"``: keep only lines before the first invalid one, like a reader
      that stops reading there;
    * ``"drop"``: skip invalid lines (see :func:`quarantined_lines` to keep them).
    """
    parsed = parse_lines(lines)
    if on_error == "fail":
        return strict_lines(parsed)
    if on_error == "stop":
        return valid_prefix(parsed)
    if on_error == "drop":
        return typed_lines(parsed)
    raise ValueError(f"unknown error policy {on_error!r}")
