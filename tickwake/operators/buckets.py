"""Equal-width bucketing between a column's minimum and maximum."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.workspace import materialize

# Fraction by which an outer edge is extended to include the minimum or maximum value.
_EDGE_MARGIN = Decimal("0.001")


def equal_width_buckets(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Add a zero-based ``bucket`` and its edges for decimal ``value_col``, dropping null values.

    Buckets are intervals ``(bucket_low, bucket_high]``; the lowest edge is extended slightly to
    include the minimum. Bucket assignment uses exact arithmetic.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, got {bins}")
    df = materialize(df.filter(F.isnotnull(value_col)))
    low, high = (
        bound or Decimal(0)
        for bound in df.agg(F.min(value_col), F.max(value_col)).first()
    )
    lower_margin = (high - low) * _EDGE_MARGIN
    if low == high:
        padding = abs(low) * _EDGE_MARGIN or _EDGE_MARGIN
        low, high = low - padding, high + padding
    edges = [low - lower_margin] + [
        low + (high - low) * i / bins for i in range(1, bins + 1)
    ]

    # Multiply the value by the bin count, since dividing the range would round the bucket width.
    scaled_value = (F.col(value_col) - F.lit(low)) * bins
    exceeds_edge = [
        (scaled_value > F.lit((high - low) * i)).cast("int") for i in range(1, bins)
    ]
    bounds = F.lit([float(edge) for edge in edges])
    return df.withColumn("bucket", sum(exceeds_edge, F.lit(0))).withColumns(
        {
            "bucket_low": F.get(bounds, "bucket"),
            "bucket_high": F.get(bounds, F.col("bucket") + 1),
        }
    )
