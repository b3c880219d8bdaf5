"""Row counts for multiple DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(**named_dfs: DataFrame) -> DataFrame:
    """Return one row with a count column per named DataFrame, as a single lazy query."""
    tagged_dfs = [
        df.select(F.lit(name).alias("frame")) for name, df in named_dfs.items()
    ]
    count_exprs = [F.count_if(F.col("frame") == name).alias(name) for name in named_dfs]
    return reduce(DataFrame.union, tagged_dfs).agg(*count_exprs)
