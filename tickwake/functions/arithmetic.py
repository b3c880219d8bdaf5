"""Deterministic arithmetic, independent of row order, partitioning and floating-point rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TICKS_PER_UNIT = 10_000
_MILLIONTHS = 1_000_000

# Output columns of :func:`moment_sums`. They are additive across groups and batches.
MOMENT_COLUMNS = ("n", "total", "squares")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals, rounding once to 6 decimal places, half away from zero.

    Spark returns a quotient with scale 6 when the numerator has the maximum precision of 38.
    With lower precision, the quotient would be rounded to a larger scale and then rounded again.
    Returns null for a zero denominator.
    """
    return F.try_divide(numerator.cast("decimal(38,8)"), denominator).cast(
        "decimal(32,6)"
    )


def to_ticks(price: Column) -> Column:
    """Convert a scale-4 price to whole ticks of 0.0001, which a double represents exactly."""
    return F.rint(price.cast("double") * _TICKS_PER_UNIT)


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from ``start`` to ``end``, or null if ``start`` is 0."""
    return F.try_divide((end - start) * 100, start)


def price_return(start_price: Column, end_price: Column) -> Column:
    """Compute the unrounded percent return. Equal price ratios produce identical doubles."""
    return percent_change(to_ticks(start_price), to_ticks(end_price))


def exact_mean(column: Column | str) -> Column:
    """Aggregate a decimal column to its mean at a scale above 20; ``avg`` adds only 4 places."""
    return F.try_divide(F.sum(column), F.count(column))


def mean(column: Column | str) -> Column:
    """Return the :func:`exact_mean` aggregate as a double, so that equal means tie in rankings."""
    return exact_mean(column).cast("double")


def mean_sums(column: Column | str) -> list[Column]:
    """Aggregate returns into a partial count ``n`` and sum ``total`` for :func:`mean_from_sums`."""
    return [F.count(column).alias("n"), F.sum(column).alias("total")]


def mean_from_sums() -> Column:
    """Merge partial counts and sums into an overall mean identical to :func:`exact_mean`."""
    return F.try_divide(F.sum("total").cast("decimal(20,6)"), F.sum("n"))


def moment_sums(column: Column) -> list[Column]:
    """Aggregate a scale-6 decimal, in millionths, into its exact count, sum and sum of squares."""
    scaled = (column * _MILLIONTHS).cast("decimal(18,0)")
    zero = F.lit(0)
    return [
        F.count(scaled).alias("n"),
        F.coalesce(F.sum(scaled), zero).cast("decimal(38,0)").alias("total"),
        F.coalesce(F.sum(scaled * scaled), zero).cast("decimal(38,0)").alias("squares"),
    ]


def merge_moments() -> list[Column]:
    """Return aggregates that merge the :func:`moment_sums` of multiple groups."""
    return [F.sum(name).alias(name) for name in MOMENT_COLUMNS]


def mean_from_moments() -> Column:
    """Compute the mean from a row of :func:`moment_sums`, or null if the count is 0."""
    return F.try_divide(
        F.col("total").cast("double"), F.col("n").cast("double") * _MILLIONTHS
    )


def stddev_from_moments() -> Column:
    """Compute the sample standard deviation from a row of :func:`moment_sums`.

    The sum of squares is centered on the integer part of the mean using integer arithmetic, which
    avoids catastrophic cancellation. Returns null for fewer than two values.
    """
    n, total = F.col("n"), F.col("total")
    quotient = F.expr("total div n")
    remainder = total % n
    sum_sq_dev = (F.col("squares") - quotient * (total + remainder)).cast(
        "double"
    ) - F.pow(remainder, 2) / n
    return F.when(n > 1, F.sqrt(sum_sq_dev / (n - 1)) / _MILLIONTHS)
