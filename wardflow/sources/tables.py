"""Loading warehouse and landing tables, and finding a shared scratch folder.

Every job takes the folder that holds the tables as an argument; tables are
Parquet files named ``<table>.parquet`` inside it.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A table of more rows is dealt to tasks by its number of rows.
ROWS_AT_ONCE = 500_000

# At most so many rows are sorted or grouped by one task of such a table.
MOST_ROWS = 2_500_000

# Up to so many partitions Spark writes rows to as they come. For more it first gathers a task's rows in memory.
DIRECT_PARTITIONS = 200

# Up to so many rows of a list of workbooks, columns or trusts are sent to every task.
SHORT_LIST = 50_000

# Landing tables, as jobs receive them.
LANDING_TABLES = ("sheet_cells", "weather_payloads", "trend_payloads")

# Warehouse tables loaded earlier.
WAREHOUSE_TABLES = (
    "daily_pressure",
    "organisations",
    "services",
    "region_cities",
    "city_regions",
    "weather_daily",
    "search_trends",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).daily_pressure``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.base_dir, name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write intermediate tables put them here, never on a machine-local
    path, so that they survive the loss of an executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{shared_dir(spark)}/wardflow/{label}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """False when ``path`` is missing or has no data file yet; any other failure to read it is raised.

    Callers replace partitions by what they merged with the stored rows, so a table
    that can't be read just now must not pass for an empty one.
    """
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions that it holds.

    Rows are gathered by partition first, so each partition gets few files.
    """
    gathered = df.hint("rebalance", F.col(column))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def dealt_by(df: DataFrame, rows: int | None, *columns: str) -> DataFrame:
    """``df`` partitioned by ``columns`` for about ``rows`` rows; left to Spark if these are few or unknown.

    Spark merges shuffled partitions by their compressed size. Workbook cells and their figures repeat so much
    that one task would then have to sort millions of them, more than its memory holds. For the same reason a small
    file holds millions of them, so they are dealt without gathering them first, unless there are too many for that.
    Both sides of a join are dealt alike, or Spark would move one of them again.
    """
    if rows is None or rows <= ROWS_AT_ONCE:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    direct = min(DIRECT_PARTITIONS, max(usual, math.ceil(rows / ROWS_AT_ONCE)))
    return df.repartition(max(direct, math.ceil(rows / MOST_ROWS)), *columns)


def gathered_by(df: DataFrame, column: str, rows: int, most: int) -> DataFrame:
    """``df`` with the rows of one value of ``column`` together, to be written to few files per value.

    ``rows`` is the number of rows and ``most`` that of the most frequent value. Every task writes a file for each
    value it holds, so rows dealt by anything else make as many files as tasks times values. Values of many rows are
    dealt to several tasks, as a task sorts its rows by value before it writes them.
    """
    if rows <= ROWS_AT_ONCE:
        return df.hint("rebalance", F.col(column))
    part = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(math.ceil(most / ROWS_AT_ONCE)))
    return dealt_by(df.withColumn("_part", part), rows, column, "_part").drop("_part")


def listed(rows: DataFrame) -> DataFrame:
    """``rows`` stored once, to be joined to cells or their figures without moving these if there are few.

    Spark judges a table by the size of its compressed files. Cells repeat so much that they take a hundred
    times more memory, so the way to join them is named here and in the other joins of cells. They are looked
    up in a hash table of the shorter side, as sorting them would take more memory than a task has.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    stored = rows.checkpoint()
    return F.broadcast(stored) if stored.count() <= SHORT_LIST else stored.hint("shuffle_hash")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the session names one."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
