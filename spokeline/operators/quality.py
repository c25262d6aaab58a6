"""Data checks: each returns its violations, and none means pass.

A check is a small declarative spec; every check on one table is answered
from a single aggregation pass over it (conditional counts), rather than one
scan per check. Relationship checks reduce the child to its distinct keys
before meeting the parent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    check_name: str
    column_name: str
    accepted: tuple | None = None

    def violated(self, df: DataFrame) -> Column:
        """Condition that marks a violating row of ``df``."""
        if self.check_name == "not_null":
            return F.col(self.column_name).isNull()
        if self.check_name == "positive_value":
            return F.coalesce(F.col(self.column_name) < 1, F.lit(False))
        if self.check_name == "accepted_values":
            return accepted_violation(df, self.column_name, self.accepted)
        if self.check_name == "no_nulls":
            return any_null(df)
        raise ValueError(self.check_name)


def accepted_violation(df: DataFrame, column: str, accepted: tuple) -> Column:
    """A non-null value outside the accepted list (compared in the column's own type)."""
    dtype = df.schema[column].dataType
    values = [F.lit(v).cast(dtype) for v in accepted]
    c = F.col(column)
    return c.isNotNull() & ~c.isin(values)


def any_null(df: DataFrame) -> Column:
    """True when any column of ``df`` (from its schema) is null."""
    out = F.lit(False)
    for c in df.columns:
        out = out | F.col(c).isNull()
    return out


def count_violations(df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    """One row per check: (model, check_name, column_name, violations), from one pass."""
    counts = df.agg(*[F.count_if(chk.violated(df)).alias(f"_c{i}") for i, chk in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(chk.check_name).alias("check_name"),
                              F.lit(chk.column_name).alias("column_name"),
                              F.col(f"_c{i}").alias("violations"))
                     for i, chk in enumerate(checks)])
    return counts.select(F.inline(rows))


def unaccepted_values(df: DataFrame, model: str, checks: list[Check]) -> DataFrame:
    """Per accepted-values check, each unaccepted value (as text) and its row count, in one pass."""
    cases = F.array(*[
        F.when(accepted_violation(df, chk.column_name, chk.accepted),
               F.struct(F.lit(chk.column_name).alias("column_name"),
                        F.col(chk.column_name).cast("string").alias("value")))
        for chk in checks])
    return (df.select(F.explode(F.filter(cases, lambda x: x.isNotNull())).alias("v"))
            .groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(model).alias("model"), "column_name", "value", "rows"))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-null child keys absent from the parent, with their child row counts.

    The child folds to (key, rows) with map-side partial aggregation before
    the anti join, so only distinct keys meet the parent.
    """
    keys = (child.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("station_id")).agg(F.count(F.lit(1)).alias("rows")))
    return keys.join(parent.select(F.col(field).alias("station_id")), "station_id", "left_anti")


# The checks the models declare.
MEMBERSHIP_TYPES = ("null", "Customer", "Subscriber")
USER_TYPES = ("0", "1", "2")
GENDERS = (0, 1, 2)

TRIP_CHECKS = [
    Check("not_null", "trip_key"),
    Check("not_null", "trip_duration"),
    Check("positive_value", "trip_duration"),
    Check("accepted_values", "membership_type", MEMBERSHIP_TYPES),
    Check("accepted_values", "user_type", USER_TYPES),
    Check("accepted_values", "gender", GENDERS),
]
FACT_CHECKS = TRIP_CHECKS + [
    Check("not_null", "trip_amount"),
    Check("positive_value", "trip_amount"),
]
DIMENSION_CHECKS = [
    Check("not_null", "station_id"),
    Check("not_null", "name"),
    Check("not_null", "latitude"),
    Check("not_null", "longitude"),
    Check("no_nulls", "*"),
]
