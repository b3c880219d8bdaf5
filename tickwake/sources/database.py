"""Read and write relational database tables over JDBC."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tickwake.sources.files import SourceFolder, conform_to_schema
from tickwake.sources.schemas import SOURCE_TABLES, get_table_schema

URL_SETTING = "spark.tickwake.database.url"

_DEFAULT_OPTIONS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Database:
    """A JDBC client for a database with standard SQL quoting, such as PostgreSQL.

    The JDBC driver must be on Spark's classpath.

    Attributes:
        spark: The session used for reads.
        url: The JDBC URL.
        connections: The maximum number of concurrent connections.
        options: Additional JDBC options, such as ``user`` and ``password``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create a client from the ``spark.tickwake.database.url`` setting."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            raise ValueError(f"set {URL_SETTING} to the database's JDBC address")
        return cls(spark, url)

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema, filling missing columns with nulls."""
        return conform_to_schema(
            self._read_in_ranges(table, "id"), get_table_schema(table)
        )

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Run a query, reading in parallel if ``split_by`` names an integer partition column."""
        subquery = f"({sql}) AS query_result"
        return (
            self._read_in_ranges(subquery, split_by)
            if split_by
            else self._reader(subquery).load()
        )

    def extract(
        self, output_dir: str, tables: Iterable[str] = SOURCE_TABLES
    ) -> SourceFolder:
        """Extract tables to a new Parquet directory to avoid repeated database reads."""
        target = SourceFolder(self.spark, output_dir)
        for table in tables:
            self.read(table).write.parquet(target.path(table))
        return target

    def append(
        self, table: str, df: DataFrame, column_types: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to ``table``, creating the table if it does not exist.

        ``column_types``, such as ``ticker VARCHAR(10)``, override Spark's defaults for a new table.
        Tasks commit independently, so the table should have a primary key to reject duplicates.
        """
        options = {
            **_DEFAULT_OPTIONS,
            "numPartitions": str(self.connections),
            **self.options,
        }
        if column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def _reader(self, relation: str) -> DataFrameReader:
        options = {**_DEFAULT_OPTIONS, **self.options}
        return self.spark.read.format("jdbc").options(
            url=self.url, dbtable=relation, **options
        )

    def _read_in_ranges(self, relation: str, column: str) -> DataFrame:
        """Read ``relation`` in parallel, with one range partition of ``column`` per connection.

        The first and last ranges are open-ended, and nulls are included.
        """
        bounds_sql = f'SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {relation}'
        lower_bound, upper_bound = self.query(bounds_sql).first()
        reader = self._reader(relation)
        if lower_bound != upper_bound:
            reader = reader.options(
                partitionColumn=column,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load()


def extract_raw_metrics(database: Database) -> DataFrame:
    """Extract raw guidance metrics joined with their announcements and companies.

    The database only scans ID ranges; the joins run in Spark.
    """
    announcements = database.query(
        'SELECT "id" AS "event_id", "company_id", "announcement_date", "filing_timestamp"'
        " FROM guidance_events",
        split_by="event_id",
    )
    companies = database.read("companies").withColumnRenamed("id", "company_id")
    metrics = database.read("guidance_metrics").withColumnRenamed("id", "metric_id")
    return metrics.join(announcements.join(companies, "company_id"), "event_id").select(
        "metric_id",
        "event_id",
        "announcement_date",
        "filing_timestamp",
        "ticker",
        "sector",
        "metric_type",
        "prior_value",
        "new_value",
    )
