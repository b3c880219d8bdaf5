"""Row numbering and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 1024


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the one-based row number within each group.

    Each group is processed in a single task, so this is intended for aggregated data.
    """
    return df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``, for groups of any size.

    For ``n`` up to the window group limit threshold, Spark limits each task's rows before the
    shuffle. Above it, groups are salted and the limit is applied per salt value first.
    """
    in_top_n = F.col("position") <= n
    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        salted_df = df.withColumn(
            "salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
        )
        df = (
            with_position(salted_df, [*keys, "salt"], order_by)
            .filter(in_top_n)
            .select(df.columns)
        )
    return with_position(df, keys, order_by).filter(in_top_n)
