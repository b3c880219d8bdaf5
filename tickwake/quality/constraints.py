"""Validate database-style integrity constraints over whole tables.

Violations have the columns ``row_id``, ``column_name`` and ``rule``. Each check reads only the
columns it needs, so wide rows are never shuffled. Foreign keys are looked up once per distinct
value, so a heavily referenced parent does not become a hot key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.concurrency import run_concurrently
from tickwake.operators.joins import fits_one_task, join_large_lookup, selective_join
from tickwake.operators.repeats import split_possible_duplicates
from tickwake.quality.rules import Check, value_checks
from tickwake.sources.files import Tables
from tickwake.sources.schemas import SERIES_COLUMNS, SOURCE_TABLES, STORE_TABLES, Field


def build_violations(df: DataFrame, column: str, rule: str) -> DataFrame:
    """Report each row of ``df`` as a violation of ``rule`` in ``column``."""
    return df.selectExpr(
        "id AS row_id", f"'{column}' AS column_name", f"'{rule}' AS rule"
    )


def broken_constraints(tables: Tables, table: str) -> DataFrame:
    """Return a table's value, ``unique`` and ``foreign_key`` constraint violations."""
    df = tables.read(table)
    fields = STORE_TABLES[table]
    flagged_df, checks = df, []
    for field in _foreign_key_fields(fields):
        check = _foreign_key_check(field)
        distinct_keys = _mark_orphans(df.select(field.name).distinct(), field, tables)
        orphan_keys = distinct_keys.filter(check.broken)
        flagged_df = selective_join(
            flagged_df, orphan_keys, [field.name], "left", spread_by="id"
        )
        checks.append(check)
    return _find_violations(checks, flagged_df, df, fields)


def audit_bars(tables: Tables, table: str) -> DataFrame:
    """Return the :func:`broken_constraints` of a daily bar table, plus all superseded bar versions.

    A small table is scanned three times: for ids, for trade dates, and to identify violating rows.
    A large one takes extra scans so that only possible duplicates are grouped and joined.
    """
    df = tables.read(table)
    fields = STORE_TABLES[table]
    key_cols = [SERIES_COLUMNS[table], "trade_date"]
    candidates, _ = split_possible_duplicates(df, key_cols)
    key_stats = candidates.groupBy(*key_cols).agg(
        F.max("id").alias("latest_id"), F.count("*").alias("versions")
    )
    is_suspect = F.col("versions") > 1
    checks = [Check("trade_date", "repeated_bar", F.col("id") < F.col("latest_id"))]
    if not fits_one_task(df):
        joined_df = join_large_lookup(
            candidates,
            key_stats.filter(is_suspect),
            key_cols,
            spread_by="id",
            nulls_match=True,
        )
        duplicate_violations = build_violations(
            joined_df.filter(checks[0].broken), "trade_date", "repeated_bar"
        )
        return broken_constraints(tables, table).unionByName(duplicate_violations)
    for field in _foreign_key_fields(fields):
        key_stats = _mark_orphans(key_stats, field, tables)
        checks.append(_foreign_key_check(field))
        is_suspect |= checks[-1].broken
    flagged_df = join_large_lookup(
        df,
        key_stats.filter(is_suspect),
        key_cols,
        "left",
        spread_by="id",
        nulls_match=True,
    )
    return _find_violations(checks, flagged_df, df, fields)


def audit_tables(
    tables: Tables, table_names: Sequence[str] = tuple(SOURCE_TABLES)
) -> DataFrame:
    """Return all violations in the given tables, including duplicate bars, tagged with ``table_name``."""

    def audit_table(table: str) -> DataFrame:
        violations = (audit_bars if table in SERIES_COLUMNS else broken_constraints)(
            tables, table
        )
        return violations.select(F.lit(table).alias("table_name"), "*")

    spark = tables.read(table_names[0]).sparkSession
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, audit_table, table_names)
    )


def _find_violations(
    checks: Sequence[Check],
    flagged_df: DataFrame,
    df: DataFrame,
    fields: Sequence[Field],
) -> DataFrame:
    """Evaluate ``checks`` and the value checks in one pass, then append ``unique`` violations."""
    checks = [*value_checks(fields), *checks]
    violation_exprs = [
        F.when(
            is_violated, F.expr(f"struct('{column}' AS column_name, '{rule}' AS rule)")
        )
        for column, rule, is_violated in checks
    ]
    violations = (
        flagged_df.filter(F.greatest(F.lit(False), *(check.broken for check in checks)))
        .select(F.expr("id AS row_id"), F.inline(F.array(*violation_exprs)))
        .filter("rule IS NOT NULL")
    )
    uniqueness_violations = [
        build_violations(_find_duplicates(df, f.name), f.name, "unique")
        for f in fields
        if f.unique
    ]
    return reduce(DataFrame.unionByName, uniqueness_violations, violations)


def _find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with a duplicate non-null value in ``column``."""
    candidates = df.filter(F.isnotnull(column))
    if column == "id":
        candidates, _ = split_possible_duplicates(candidates, ["id"])
    duplicate_keys = (
        candidates.groupBy(column).count().filter("count > 1").select(column)
    )
    # Violations identify rows by id, so duplicate ids need no join back to the source rows.
    if column == "id":
        return duplicate_keys
    return join_large_lookup(
        candidates,
        duplicate_keys,
        [column],
        "left_semi",
        spread_by="id",
        nulls_match=True,
    )


def _foreign_key_fields(fields: Sequence[Field]) -> list[Field]:
    return [field for field in fields if field.parent]


def _mark_orphans(child_keys: DataFrame, field: Field, tables: Tables) -> DataFrame:
    """Add a ``<field>_unknown`` flag for non-null foreign keys missing from the parent table."""
    parent_keys = (
        tables.read(field.parent)
        .selectExpr(f"id AS {field.name}", "true AS known")
        .distinct()
    )
    is_orphan = F.isnotnull(field.name) & F.isnull("known")
    joined_df = child_keys.join(parent_keys, field.name, "left")
    return joined_df.withColumn(f"{field.name}_unknown", is_orphan).drop("known")


def _foreign_key_check(field: Field) -> Check:
    return Check(field.name, "foreign_key", F.col(f"{field.name}_unknown"))
