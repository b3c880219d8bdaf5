"""Single-value constraint checks derived from the schema's field definitions."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwake.sources.schemas import Field


class Check(NamedTuple):
    """A column constraint. ``broken`` is true for rows that violate it, else false or null."""

    column: str
    rule: str
    broken: Column


def value_checks(
    fields: Iterable[Field], record: Column | None = None
) -> Iterator[Check]:
    """Yield the ``not_null``, ``category`` and ``length`` checks for columns or struct fields."""
    for field in fields:
        if not (field.required or field.categories or field.max_length):
            continue
        value = F.col(field.name) if record is None else record[field.name]
        if field.required:
            yield Check(field.name, "not_null", value.isNull())
        if field.categories:
            yield Check(field.name, "category", ~value.isin(*field.categories))
        if field.max_length:
            yield Check(field.name, "length", F.length(value) > field.max_length)


def names_of_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def reasons(checks: Iterable[Check]) -> Column:
    """Return an array of a row's failed checks, each formatted as ``column: rule``."""
    return names_of_true_conditions(
        {f"{check.column}: {check.rule}": check.broken for check in checks}
    )
