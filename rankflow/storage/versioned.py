"""Atomic writes for merge targets, which cannot be rebuilt from source after a failed write."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days
from rankflow.runtime import create_small_dataframe
from rankflow.storage.table import Field, Table
from rankflow.storage.warehouse import Warehouse

VERSION_FIELD = Field(
    "version", "bigint", "Number of the merge that wrote the partition"
)


class VersionedTable:
    """A table with atomic writes, partitioned by day and `VERSION_FIELD`.

    A write adds a new version of each changed day, then publishes them by appending a single file
    to a commit log table. Until that commit, readers see the previous snapshot. Superseded
    partitions are retained for in-flight readers.
    """

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._warehouse = warehouse
        self._table = table
        self._commits = Table(
            f"{table.name}_commits",
            f"Published partitions of {table.name}; each day's greatest version is current",
            (
                VERSION_FIELD,
                Field("day", "bigint", f"Value of {table.day_column}"),
                Field("has_rows", "boolean", "False if this version emptied the day"),
            ),
            partition_by=(),
        )
        self._current = self._latest_commits()

    @property
    def days(self) -> Days:
        """All committed days, including empty ones."""
        return Days.of(commit.day for commit in self._current)

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the current version of the given days, pruning all other partitions."""
        partition_keys = [
            f"{c.day}/{c.version}"
            for c in self._current
            if c.has_rows and c.day in days
        ]
        is_current = F.concat_ws("/", *self._table.partition_by).isin(partition_keys)
        return (
            self._warehouse.read(self._table).where(is_current).drop(VERSION_FIELD.name)
        )

    def replace_days(self, df: DataFrame, days: Days) -> None:
        """Atomically replace the given days with ``df``, which may be derived from this table."""
        version = 1 + max((commit.version for commit in self._current), default=0)
        versioned_df = df.withColumn(VERSION_FIELD.name, F.lit(version))
        written_days = self._warehouse.replace(
            self._table, versioned_df, VERSION_FIELD.name, {version}
        )
        commit_df = create_small_dataframe(
            self._warehouse.spark,
            day=list(days),
            has_rows=[day in written_days for day in days],
        )
        self._warehouse.append(
            self._commits, commit_df.withColumn(VERSION_FIELD.name, F.lit(version))
        )
        self._current = self._latest_commits()

    def _latest_commits(self) -> list[Row]:
        agg_exprs = (
            F.max_by(name, "version").alias(name) for name in ("version", "has_rows")
        )
        return (
            self._warehouse.read(self._commits).groupBy("day").agg(*agg_exprs).collect()
        )
