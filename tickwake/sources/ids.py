"""ID generation and conflict detection for stored tables.

Each table has two ID ranges: loaded rows keep their source IDs, and inbox rows get store-generated
IDs in a much higher range. The source can therefore keep incrementing its IDs, and a foreign key
loaded later cannot resolve to the wrong parent row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.operators.joins import fits_one_task, make_key_splitter
from tickwake.operators.repeats import bitmap_block
from tickwake.operators.versions import generate_ids
from tickwake.sources.schemas import SOURCE_TABLES, get_field_names
from tickwake.workspace import materialize

MAX_SOURCE_ID = 1 << 62

# Columns that must match for incoming and stored rows with the same ID to be the same record. The
# store never updates them. Rows in other tables are immutable, so all their columns must match.
_NATURAL_KEYS = {
    "companies": ["ticker"],
    "guidance_events": ["company_id", "announcement_date"],
    "guidance_metrics": ["event_id", "metric_type"],
}


def generate_store_ids(*existing_dfs: DataFrame) -> Column:
    """Generate IDs in the store's reserved range using :func:`generate_ids`.

    Spark skips row groups that contain no IDs in that range.
    """
    return generate_ids(*existing_dfs, above=MAX_SOURCE_ID)


def window_id(windows: Sequence[int]) -> Column:
    """Derive an ID from ``metric_id`` and ``window_days`` that is stable across study runs.

    A metric's windows get consecutive IDs in the same range (source or store) as the metric.
    Metric IDs that would overflow that range fall back to a 64-bit hash.
    """
    metric_id = F.col("metric_id")
    offset = F.when(metric_id > MAX_SOURCE_ID, MAX_SOURCE_ID).otherwise(0)
    position = F.array_position(F.lit(sorted(windows)), F.col("window_days"))
    id_limit = MAX_SOURCE_ID // len(windows) - 1
    sequential_id = offset + (metric_id - offset - 1) * len(windows) + position
    hashed_id = F.xxhash64(metric_id, "window_days")
    return F.when(
        (metric_id - offset).between(-id_limit, id_limit), sequential_id
    ).otherwise(hashed_id)


def find_unstored_ids(
    table: str, incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the IDs of incoming rows that match no stored row on ID and natural key.

    ``taken`` flags IDs already used by a different stored row. Only IDs and hashes are shuffled.
    """
    key_hash = _natural_key_hash(table)
    stored_hashes = stored_df.select("id", key_hash.alias("held"))
    return (
        incoming_df.select("id", key_hash.alias("offered"))
        .unionByName(stored_hashes, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *map(
                F.expr,
                ["min(offered) AS least", "max(offered) AS most", "max(held) AS held"],
            )
        )
        .filter("least IS NOT NULL AND NOT (least <=> held AND most <=> held)")
        .select("id", F.isnotnull("held").alias("taken"))
    )


def split_by_block_checksum(
    table: str,
    incoming_df: DataFrame,
    stored_df: DataFrame,
    ids_to_check: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prefilter the inputs to :func:`find_unstored_ids` using checksums of contiguous ID blocks.

    Blocks with matching checksums are skipped. Rows in a block with no stored IDs are returned as
    new, unless the block contains an ID from ``ids_to_check``. No input rows are shuffled.

    Returns:
        The incoming rows to compare, the stored rows to compare them to, and rows known to be new.
    """
    if fits_one_task(incoming_df) and fits_one_task(stored_df):
        return incoming_df, stored_df, incoming_df.limit(0)
    block = bitmap_block("id").alias("_block")
    checksum = F.xxhash64("id", _natural_key_hash(table))
    incoming_checksums, stored_checksums = (
        df.select(block, checksum.alias("checksum"), F.lit(sign).alias("side"))
        for df, sign in ((incoming_df, 1), (stored_df, -1))
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    mismatch_sql = (
        "sum(side * (checksum >> 32)) != 0 OR sum(side * (checksum & 4294967295)) != 0"
    )
    blocks = materialize(
        incoming_checksums.union(stored_checksums)
        .groupBy("_block")
        .agg(F.expr(mismatch_sql).alias("differs"), F.expr("min(side) < 0 AS held"))
    )
    incoming_df, stored_df = incoming_df.select("*", block), stored_df.select(
        "*", block
    )
    split_changed = make_key_splitter(
        incoming_df, blocks.filter("differs").select("_block")
    )
    (changed_incoming_df, _), (changed_stored_df, _) = split_changed(
        incoming_df
    ), split_changed(stored_df)
    blocks_to_check = blocks.filter("held").select("_block")
    if ids_to_check is not None:
        blocks_to_check = blocks_to_check.union(
            materialize(ids_to_check.select(block).distinct())
        )
    candidate_df, new_df = make_key_splitter(incoming_df, blocks_to_check)(
        changed_incoming_df
    )
    return (
        candidate_df.drop("_block"),
        changed_stored_df.drop("_block"),
        new_df.drop("_block"),
    )


def _natural_key_hash(table: str) -> Column:
    columns = _NATURAL_KEYS.get(table) or get_field_names(SOURCE_TABLES[table])
    return F.xxhash64(*columns, *map(F.isnull, columns))
