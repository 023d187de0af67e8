"""Access to the source tables, from Parquet files or the catalog."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.days import ALL_DAYS, Days, build_time_filter
from rankflow.sources.schemas import SOURCE_COLUMNS, to_ddl

# Hour of the end-of-day content snapshot, which is used for the entire day.
CLOSING_HOUR = 23
_MAX_LISTED_DAYS = 100


@dataclass(frozen=True)
class Sources:
    """The six source tables, loaded lazily so a job requires only those it reads."""

    spark: SparkSession
    read: Callable[[str], DataFrame]
    days: Days = ALL_DAYS

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read from Parquet files or directories named ``<data_dir>/<table>.parquet``."""

        def read(table: str) -> DataFrame:
            reader = spark.read.schema(to_ddl(SOURCE_COLUMNS[table]))
            return reader.parquet(f"{data_dir}/{table}.parquet")

        return cls(spark, read)

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Sources:
        """Read from tables or views named ``<database>.<table>``, casting to the declared types."""

        def read(table: str) -> DataFrame:
            casts = {
                name: F.col(name).cast(dtype)
                for name, dtype in SOURCE_COLUMNS[table].items()
            }
            return spark.table(f"{database}.{table}").withColumns(casts)

        return cls(spark, read)

    def replace(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named tables overridden by the given DataFrames."""
        if unknown_tables := sorted(overrides.keys() - SOURCE_COLUMNS.keys()):
            raise ValueError(f"no such source table: {', '.join(unknown_tables)}")

        def read(table: str) -> DataFrame:
            return overrides[table] if table in overrides else self.read(table)

        return Sources(self.spark, read, self.days)

    def on(self, days: Days) -> Sources:
        """Filter the sources to the given days, allowing partition and row group pruning."""
        if days == ALL_DAYS:
            return self

        def read(table: str) -> DataFrame:
            df = self.read(table)
            if "imp_date" in df.columns:
                df = df.where(days.covers("imp_date"))
            if "imp_hour" in df.columns:
                df = df.where(days.covers_hour("imp_hour"))
            return df

        return Sources(self.spark, read, days)

    @property
    def app_actions(self) -> DataFrame:
        """The app's action log. Rows with the same event_id are duplicates."""
        return self.read("app_actions")

    @property
    def content_snapshots(self) -> DataFrame:
        """Full snapshots of the content catalog, taken several times a day."""
        return self.read("content_snapshots")

    @property
    def closing_snapshots(self) -> DataFrame:
        """End-of-day snapshots of the content catalog."""
        days = list(islice(self.days, _MAX_LISTED_DAYS + 1))
        if len(days) > _MAX_LISTED_DAYS:
            return self.content_snapshots.where(F.col("imp_hour") % 100 == CLOSING_HOUR)
        # Unlike a modulo predicate, a list of hours can be pushed down to skip other snapshots.
        return self.content_snapshots.where(
            build_time_filter("imp_hour", [d * 100 + CLOSING_HOUR for d in days])
        )

    @property
    def goods_snapshots(self) -> DataFrame:
        """Daily full snapshots of the goods catalog."""
        return self.read("goods_snapshots")

    @property
    def spu_map(self) -> DataFrame:
        """The manually maintained, undated mapping from product titles to product lines (SPUs)."""
        return self.read("spu_map")

    @property
    def trade_orders(self) -> DataFrame:
        """Daily change log of order states. Rows with the same order and day are duplicates."""
        return self.read("trade_orders")

    @property
    def preference_grades(self) -> DataFrame:
        """The recommender's daily SPU scores per title, franchise and topic."""
        return self.read("preference_grades")
