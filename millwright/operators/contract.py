"""Column rules of the metric history table, applied before rows are loaded.

The history table declares four columns ``NOT NULL``, limits names and the
game identifier to 40 characters and the record key to 120, and stores the
six counts as 32-bit integers.  Rows that break a rule are split off with
their reasons instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.schemas import COUNT_COLUMNS, RECORD_KEY

NOT_NULL = ("Product", "Planet", "game_time_elapsed", RECORD_KEY)
MAX_LENGTH = {"Product": 40, "Planet": 40, "Star": 40, "unique_game_identifier": 40, RECORD_KEY: 120}
INT32_MIN, INT32_MAX = -2147483648, 2147483647

# Columns in table order; each adds at most one reason.
RULE_ORDER = ["Product", "Planet", "Star", *COUNT_COLUMNS, "game_time_elapsed", "unique_game_identifier", RECORD_KEY]


def _reason(column: str) -> Column:
    c = F.col(column)
    rule = None
    if column in NOT_NULL:
        rule = F.when(c.isNull(), F.lit(f"null:{column}"))
    if column in MAX_LENGTH:
        too_long = F.length(c) > MAX_LENGTH[column]
        rule = F.when(too_long, F.lit(f"length:{column}")) if rule is None else rule.when(too_long, F.lit(f"length:{column}"))
    if column in COUNT_COLUMNS:
        rule = F.when(~c.between(INT32_MIN, INT32_MAX), F.lit(f"range:{column}"))
    return rule if rule is not None else F.lit(None).cast("string")


def contract_reasons() -> Column:
    """The rules a row breaks, as ``null:``, ``length:`` and ``range:``
    reasons in table column order; empty when the row is valid.  Lengths
    count Unicode code points."""
    return F.array_compact(F.array(*[_reason(c) for c in RULE_ORDER]))


def check_contract(rows: DataFrame, keep: tuple[str, ...] = ("version_id", "position")) -> DataFrame:
    """Per row: ``valid`` and the list of ``reasons``."""
    reasons = contract_reasons()
    return rows.select(*keep, (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that pass every rule, and the rejected rows with a
    ``reasons`` column."""
    checked = rows.withColumn("reasons", contract_reasons())
    valid = checked.filter(F.size("reasons") == 0).drop("reasons")
    rejected = checked.filter(F.size("reasons") > 0)
    return valid, rejected
