"""Report filters and matching of rows to report requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.operators.joins import materialize_and_check_broadcast, salted_join
from tickwake.sources.files import conform_to_schema
from tickwake.sources.schemas import get_table_schema

ALL_REVISIONS = "all"


@dataclass(frozen=True)
class ReportFilter:
    """Filter criteria for a report. Omitted or empty fields are ignored."""

    sectors: Sequence[str] | None = None
    metric_type: str | None = None
    window_days: int | None = None
    revision_type: str | None = None

    def apply(self, dataset: DataFrame) -> DataFrame:
        """Return the dataset rows that match all criteria. Strings are compared exactly."""
        if self.sectors:
            dataset = dataset.filter(F.col("sector").isin(*self.sectors))
        if self.metric_type:
            dataset = dataset.filter(F.col("metric_type") == self.metric_type)
        if self.window_days is not None:
            dataset = dataset.filter(F.col("window_days") == self.window_days)
        if self.revision_type and self.revision_type != ALL_REVISIONS:
            dataset = dataset.filter(F.col("revision_type") == self.revision_type)
        return dataset

    def as_request(
        self, spark: SparkSession, tab: str, request_id: int = 1
    ) -> DataFrame:
        """Convert this filter to a single ``report_requests`` row."""
        values = {**vars(self), "sectors": list(self.sectors or ())}
        values.update(request_id=request_id, tab=tab)
        request_df = spark.range(0, 1, 1, 1).withColumns(
            {name: F.lit(v) for name, v in values.items()}
        )
        return conform_to_schema(request_df, get_table_schema("report_requests"))


class RequestMatcher:
    """Matches rows to multiple report requests in a single pass.

    Requests are exploded into a lookup table keyed by sector or by an "any sector" wildcard, and
    each row joins on both its own sector and the wildcard. The lookup is sized once and broadcast
    to avoid shuffling the rows. If it is too large to broadcast, a salted join is used instead.
    """

    def __init__(self, requests: DataFrame) -> None:
        request_lookup = requests.selectExpr(
            "*", "coalesce(array_size(sectors), 0) = 0 AS any_sector"
        )
        request_lookup = request_lookup.selectExpr(
            "request_id",
            "tab",
            "any_sector",
            "explode(if(any_sector, array(''), array_distinct(sectors))) AS sector_key",
            f"nullif(nullif(revision_type, ''), '{ALL_REVISIONS}') AS chosen_revision",
            "nullif(metric_type, '') AS chosen_metric",
            "window_days AS chosen_window",
        )
        self._listings, self._few = materialize_and_check_broadcast(request_lookup)

    def match(self, df: DataFrame, tab: str | None = None) -> DataFrame:
        """Return each row once per matching request, optionally limited to requests for ``tab``.

        The sector and revision filters are applied here because every chart uses them, so ``df``
        can be any aggregate that retains those two columns. The request's other filters are passed
        through as ``chosen_metric`` and ``chosen_window``, which are null when unset.
        """
        request_lookup = (
            self._listings.filter(F.col("tab") == tab) if tab else self._listings
        )
        join_keys = ["any_sector", "sector_key"]
        keyed = df.select(
            "*", F.expr("stack(2, true, '', false, sector)").alias(*join_keys)
        )
        if self._few:
            joined = keyed.join(F.broadcast(request_lookup), join_keys)
        else:
            joined = salted_join(
                keyed, request_lookup, join_keys, spread_by=F.struct(*df.columns)
            )
        matched = joined.filter(
            "chosen_revision IS NULL OR chosen_revision = revision_type"
        )
        return matched.drop(*join_keys, "tab", "chosen_revision")
