"""Data-quality checks as DataFrames of failure counts.

Every check yields rows ``relation, check, column, failures``. The not-null checks of one
relation, and its custom row checks, are counted in a single aggregate over the relation;
each unique check is one grouped count. Nothing is collected until the report is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised after reporting when one or more checks failed."""


def _report(relation: str, counts: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    cells = [F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"),
                      F.col(f"_c{i}").cast("long").alias("failures"))
             for i, (check, column) in enumerate(checks)]
    return counts.select(F.lit(relation).alias("relation"), F.inline(F.array(*cells)))


def row_checks(relation: str, frame: DataFrame, not_null: Sequence[str] = (),
               predicates: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Not-null checks on ``not_null`` and named row predicates (rows matching a predicate
    fail; a NULL result does not), counted in one aggregate."""
    aggs, checks = [], []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_c{len(aggs)}"))
        checks.append(("not_null", c))
    for name, predicate in predicates:
        aggs.append(F.count_if(F.coalesce(predicate, F.lit(False))).alias(f"_c{len(aggs)}"))
        checks.append((name, ""))
    return _report(relation, frame.agg(*aggs), checks)


def unique_check(relation: str, frame: DataFrame, column: str) -> DataFrame:
    """One failure per non-NULL value that occurs on two or more rows."""
    dup = (frame.filter(F.col(column).isNotNull()).groupBy(column).count()
           .filter(F.col("count") > 1))
    return dup.agg(F.count(F.lit(1)).alias("_c0")).transform(
        lambda f: _report(relation, f, [("unique", column)]))


def with_passed(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("failures") == 0)


def enforce(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` naming the failed checks, if any; else return the
    report."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.check}({r.column})={r.failures}" for r in failed)
        raise QualityGateError(f"{len(failed)} data-quality check(s) failed: {names}")
    return report
