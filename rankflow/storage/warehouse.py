"""A catalog database of partitioned tables, with support for idempotent writes."""

from __future__ import annotations

import re
from collections.abc import Set

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days
from rankflow.runtime import scratch_path
from rankflow.storage.table import OVERWRITE_OPTION, Table, to_sql_literal

Partition = tuple[int, ...]


class Warehouse:
    """The database that jobs write to. Concurrent writes to one partition are not supported.

    ``location`` is the storage path for a new database; it is ignored if the database exists.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database is named by letters, digits and _, got {database!r}"
            )
        self.spark = spark
        self.database = database
        self._opened: set[str] = set()
        location_clause = f" LOCATION {to_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty database under the shared checkpoint directory."""
        location = scratch_path(spark, "rankflow")
        return cls(spark, location.rpartition("/")[2], location)

    @property
    def location(self) -> str:
        metadata = self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
        return dict(metadata)["Location"].rstrip("/")

    def open(self, table: Table) -> str:
        """Create the table if it does not exist and return its qualified name."""
        qualified_name = f"`{self.database}`.`{table.name}`"
        if qualified_name not in self._opened:
            if self.spark.catalog.tableExists(qualified_name):
                self._check_overwrite_mode(table, qualified_name)
            else:
                self._create(table, qualified_name)
            self._opened.add(qualified_name)
        return qualified_name

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the given days, pruning all other partitions."""
        qualified_name = self.open(table)
        self.spark.catalog.refreshTable(qualified_name)
        df = self.spark.table(qualified_name).select(*table.columns)
        return df if days == ALL_DAYS else df.where(days.covers(table.day_column))

    def days(self, table: Table) -> Days:
        """Return the days that have a partition, including empty partitions."""
        return Days.of(partition[0] for partition in self._partitions(self.open(table)))

    def latest_day(self, table: Table, up_to: int) -> int | None:
        """Return the latest non-empty day on or before ``up_to``, or None if there is none."""
        candidates = sorted(
            (day for day in self.days(table) if day <= up_to), reverse=True
        )
        return next(
            (d for d in candidates if not self.read(table, Days.of([d])).isEmpty()),
            None,
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append a few metadata rows as a single file, so that they become visible atomically."""
        df.select(*table.columns).coalesce(1).write.insertInto(self.open(table))

    def extend(self, table: Table, df: DataFrame, rebalance: bool = True) -> Days:
        """Append rows to a partitioned table as new files and return the days written."""
        output_df = _rebalance(table, df) if rebalance else df
        written_partitions = self._insert(table, output_df, overwrite=False)
        return Days.of(partition[0] for partition in written_partitions)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table."""
        df = df.select(*table.columns)
        sorted_df = df.sortWithinPartitions(*table.sort_by) if table.sort_by else df
        sorted_df.write.insertInto(self.open(table), overwrite=True)

    def clear(self, table: Table, partition: Partition = ()) -> None:
        """Truncate a single partition or an unpartitioned table by overwriting it with no rows."""
        spec = ", ".join(
            f"{k} = {v}" for k, v in zip(table.partition_by, partition, strict=True)
        )
        target = f"{self.open(table)} PARTITION ({spec})" if spec else self.open(table)
        null_columns = ", ".join("NULL" for _ in table.data_columns)
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {null_columns} WHERE false")

    def replace_days(
        self, table: Table, df: DataFrame, days: Days, rebalance: bool = True
    ) -> None:
        """Overwrite the given days with the matching rows of ``df``. Other days are unchanged."""
        filtered_df = (
            df if days == ALL_DAYS else df.where(days.covers(table.day_column))
        )
        self.replace(table, filtered_df, table.day_column, days, rebalance)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        column: str,
        values: Days | Set[int],
        rebalance: bool = True,
    ) -> Days:
        """Overwrite the partitions whose ``column`` is in ``values`` with ``df``.

        Matching partitions that receive no rows are truncated. Returns the days that received
        rows. Without ``rebalance``, each task of ``df`` writes its own files.
        """
        qualified_name = self.open(table)
        column_index = table.partition_by.index(column)
        # The number of days is bounded but the number of subpartitions is not, so list by spec.
        specs = (
            [f"PARTITION ({column} = {value})" for value in values]
            if column_index
            else [""]
        )
        existing_partitions = (
            p for spec in specs for p in self._partitions(qualified_name, spec)
        )
        target_partitions = {
            p for p in existing_partitions if p[column_index] in values
        }
        output_df = _rebalance(table, df) if rebalance else df
        written_partitions = self._insert(table, output_df, overwrite=True)
        for partition in target_partitions - written_partitions:
            self.clear(table, partition)
        return Days.of(partition[0] for partition in written_partitions)

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> set[Partition]:
        observation = Observation()
        (
            df.select(*table.data_columns, *table.partition_by)
            .observe(
                observation,
                F.collect_set(F.array(*table.partition_by)).alias("written"),
            )
            .sortWithinPartitions(*table.partition_by, *table.sort_by)
            .write.insertInto(self.open(table), overwrite=overwrite)
        )
        return {tuple(partition) for partition in observation.get["written"]}

    def _create(self, table: Table, qualified_name: str) -> None:
        try:
            self.spark.sql(table.create_statement(qualified_name))
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            # The files exist without a catalog entry, as happens in a session with no metastore.
            self.spark.sql(
                table.create_statement(qualified_name, f"{self.location}/{table.name}")
            )
            if table.partition_by:
                self.spark.catalog.recoverPartitions(qualified_name)

    def _check_overwrite_mode(self, table: Table, qualified_name: str) -> None:
        ddl = self.spark.sql(f"SHOW CREATE TABLE {qualified_name}").first()[0]
        dynamic_overwrite = re.search(
            rf"{OVERWRITE_OPTION}\W+dynamic", ddl, re.IGNORECASE
        )
        if table.partition_by and not dynamic_overwrite:
            raise ValueError(
                f"{qualified_name} lacks the option {OVERWRITE_OPTION} 'dynamic', "
                "without which writing one day would erase the others"
            )

    def _partitions(self, qualified_name: str, spec: str = "") -> list[Partition]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {qualified_name} {spec}"
        ).collect()
        return [
            tuple(map(int, re.findall(r"=(\d+)", path))) for (path,) in partition_rows
        ]


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    """Add a rebalance hint to split large days across tasks and coalesce small ones."""
    return df.select(*table.columns).hint("rebalance", *table.partition_by)
