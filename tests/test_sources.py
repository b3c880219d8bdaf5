"""Test Parquet sources, JDBC sources and shared folder configuration."""

import uuid
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import settings, values
from tests.compare import assert_same_rows
from tickwake.sources.database import URL_SETTING, Database, extract_raw_metrics
from tickwake.sources.files import SchemaMismatch, SourceFolder
from tickwake.sources.schemas import get_table_schema
from tickwake.workspace import SHARED_FOLDER_SETTING, new_work_folder, get_shared_folder


def make_companies_source(spark, folder, **columns) -> SourceFolder:
    pq.write_table(pa.table(columns), folder / "companies.parquet")
    return SourceFolder(spark, str(folder))


def test_missing_optional_columns_are_null_and_narrow_types_are_upcast(spark, tmp_path):
    source = make_companies_source(
        spark, tmp_path, name=["A"], ticker=["A"], id=pa.array([7], "int32")
    )
    source.check_schemas(["companies"])
    companies_df = source.read("companies")
    assert companies_df.schema == get_table_schema("companies")
    assert values(companies_df, "id", "ticker", "sector") == [(7, "A", None)]


def test_schema_mismatch_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    source = make_companies_source(
        spark, tmp_path, id=[1], name=["A"], market_cap_usd=[1.5]
    )
    with pytest.raises(
        SchemaMismatch, match="ticker is missing.*market_cap_usd is double"
    ):
        source.check_schemas(["companies"])


@pytest.fixture(scope="module")
def database(spark, awkward, tmp_path_factory) -> Database:
    """Create an in-memory Derby database in the Spark JVM and load three edge-case tables."""
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    with settings(
        spark, {URL_SETTING: f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}
    ):
        database = Database.from_settings(spark)
    for table in ("companies", "guidance_events", "guidance_metrics"):
        database.append(table, awkward.read(table))
    return database


@pytest.mark.parametrize("table", ["companies", "guidance_events"])
@pytest.mark.parametrize("connections", [1, 5])
def test_jdbc_round_trip_preserves_types_and_rows(
    spark, awkward, database, table, connections
):
    df = Database(spark, database.url, connections).read(table)
    assert df.rdd.getNumPartitions() == connections
    assert df.dtypes == awkward.read(table).dtypes
    assert_same_rows(df.collect(), awkward.read(table).collect())


def test_extract_raw_metrics_requires_matching_event_and_company(awkward, database):
    companies, events, metrics = (
        {row.id: row for row in awkward.read(table).collect()}
        for table in ("companies", "guidance_events", "guidance_metrics")
    )
    expected = [
        (
            m.id,
            e.id,
            e.announcement_date,
            e.filing_timestamp,
            c.ticker,
            c.sector,
            *m[2:5],
        )
        for m in metrics.values()
        if (e := events.get(m.event_id)) and (c := companies.get(e.company_id))
    ]
    assert 0 < len(expected) < len(metrics)
    assert_same_rows(extract_raw_metrics(database).collect(), expected)


def test_database_extract_can_be_read_as_a_source(awkward, database, tmp_path):
    source = database.extract(str(tmp_path), ["companies"])
    source.check_schemas(["companies"])
    assert_same_rows(
        source.read("companies").collect(), awkward.read("companies").collect()
    )


def test_partitioned_query_keeps_rows_with_null_partition_column(awkward, database):
    result_df = database.query(
        'SELECT "id", "id" * "fiscal_quarter" AS "sparse" FROM guidance_events',
        split_by="sparse",
    )
    assert result_df.rdd.getNumPartitions() == database.connections
    assert values(result_df, "id") == values(awkward.read("guidance_events"), "id")


def test_database_url_is_required(spark):
    with pytest.raises(ValueError, match=URL_SETTING):
        Database.from_settings(spark)


def test_work_folder_is_under_configured_shared_folder(spark):
    assert new_work_folder(spark, "trial").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
