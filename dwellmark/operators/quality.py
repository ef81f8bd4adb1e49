"""Data quality rules and violation counts.

As in SQL, nulls pass every rule except ``not_null``.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from dwellmark.functions.parsing import parse_as
from dwellmark.operators.merging import union_all
from dwellmark.schemas import STRING


def _identity(value: Column) -> Column:
    return value


class ConstraintViolation(ValueError):
    """Raised when a batch fails validation. ``violations`` maps (column, rule) to the number of violating rows."""

    def __init__(self, table: str, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{column} {rule}: {count}"
            for (column, rule), count in sorted(violations.items())
        )
        super().__init__(f"Rows for {table} break its rules ({details})")


@dataclass(frozen=True)
class ValidationResult:
    """A batch's row count and the number of violating rows for each failed (column, rule)."""

    rows: int
    violations: Mapping[tuple[str, str], int]

    def require_clean(self, table: str) -> None:
        """Raise ``ConstraintViolation`` for ``table`` if the batch has any violations."""
        if self.violations:
            raise ConstraintViolation(table, self.violations)


@dataclass(frozen=True)
class Check:
    """A row-level check on one column. ``is_broken`` evaluates to true for invalid values."""

    column: str
    name: str
    is_broken: Callable[[Column], Column]


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint scoped to the ``within`` columns. Each duplicate after the first row is a violation."""

    column: str
    compare_as: Callable[[Column], Column] = _identity
    within: tuple[str, ...] = ()
    name = "unique"

    def count(self, rows: DataFrame) -> DataFrame:
        """Return a single-row DataFrame with the ``violations`` count."""
        value_counts = _count_values(rows, self, self.within)
        return value_counts.selectExpr("coalesce(sum(count - 1), 0) AS violations")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: each value must exist in the column of the same name in ``parent``.

    If ``as_of`` is set, both sides must have that time column, and the parent row must not be later than the child.
    """

    column: str
    parent: DataFrame
    compare_as: Callable[[Column], Column] = _identity
    as_of: str | None = None
    name = "foreign_key"

    def count(self, rows: DataFrame) -> DataFrame:
        """Return a single-row DataFrame with the ``violations`` count."""
        value_counts = _count_values(rows, self, [self.as_of] if self.as_of else [])
        join_condition = f"child.value = parent.{self.column}"
        if self.as_of:
            join_condition += f" AND parent.{self.as_of} <= child.{self.as_of}"
        orphans = value_counts.alias("child").join(
            self.parent.alias("parent"), expr(join_condition), "left_anti"
        )
        return orphans.selectExpr("coalesce(sum(count), 0) AS violations")


Rule = Check | Unique | ForeignKey


def not_null(*columns: str) -> list[Check]:
    """Build a not-null check for each column."""
    return [Check(column, "not_null", isnull) for column in columns]


def max_length(**limits: int) -> list[Check]:
    """Build a check on the maximum number of characters for each column."""
    return [
        Check(column, "length", lambda text, n=limit: length(text) > n)
        for column, limit in limits.items()
    ]


def in_range(column: str, min_value: float, max_value: float) -> Check:
    """Build a check that values lie between ``min_value`` and ``max_value``, inclusive."""
    return Check(column, "range", lambda value: ~value.between(min_value, max_value))


def castable_to(schema: StructType) -> list[Check]:
    """Build checks that string columns can be parsed as the non-string types declared in ``schema``."""
    return [
        Check(
            field.name,
            "type",
            lambda text, dtype=field.dataType: text.isNotNull()
            & parse_as(text, dtype).isNull(),
        )
        for field in schema
        if field.dataType != STRING
    ]


def count_violations(rows: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return column_name, rule and violations for every rule, even if it passes. ``Check`` rules share one scan."""
    check_aggs, reports = [], []
    for rule in rules:
        label_cols = [
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
        ]
        if isinstance(rule, Check):
            check_aggs.append(
                struct(
                    *label_cols,
                    count_if(rule.is_broken(col(rule.column))).alias("violations"),
                )
            )
        else:
            reports.append(rule.count(rows).select(*label_cols, "violations"))
    if check_aggs:
        reports.append(
            rows.agg(array(*check_aggs).alias("checks")).select(inline("checks"))
        )
    return union_all(reports)


def audit_tables(tables: Mapping[str, tuple[DataFrame, Iterable[Rule]]]) -> DataFrame:
    """Run ``count_violations`` on each table with its rules and union the results, labelled by ``table_name``."""
    reports = (
        count_violations(rows, rules).select(lit(name).alias("table_name"), "*")
        for name, (rows, rules) in tables.items()
    )
    return union_all(reports)


def validate_batch(rows: DataFrame, rules: Iterable[Rule]) -> ValidationResult:
    """Count rows and violations in a single action. Only one row per rule is collected to the driver."""
    row_counter = Check(rows.columns[0], "exists", lambda _: lit(True))
    counts = {
        (column, rule): count
        for column, rule, count in count_violations(
            rows, [row_counter, *rules]
        ).collect()
    }
    row_count = counts.pop((row_counter.column, row_counter.name))
    return ValidationResult(
        row_count, {rule: count for rule, count in counts.items() if count}
    )


def enforce(rows: DataFrame, rules: Iterable[Rule], table: str) -> None:
    """Raise ``ConstraintViolation`` if any row to be written to ``table`` violates a rule."""
    validate_batch(rows, rules).require_clean(table)


def _count_values(
    rows: DataFrame, rule: Unique | ForeignKey, group_cols: Iterable[str]
) -> DataFrame:
    """Return the ``count`` of each distinct non-null ``value``, so that a hot key is looked up only once."""
    value = rule.compare_as(col(rule.column)).alias("value")
    return (
        rows.dropna(subset=[rule.column])
        .groupBy(value, *group_cols)
        .count()
        .dropna(subset=["value"])
    )
