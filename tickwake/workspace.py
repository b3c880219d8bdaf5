"""Persist intermediate results in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet compression codec for the store's tables and its jobs' intermediate results.
COMPACT_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickwake-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputing them on each use."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columns(
    rows: DataFrame, purpose: str, codec: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for compression and column pruning."""
    folder = new_work_folder(rows.sparkSession, purpose)
    # Rows may be large, so have the writer check the page size starting from the first row.
    rows.write.option("parquet.page.size.row.check.min", 1).parquet(
        folder, compression=codec
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
