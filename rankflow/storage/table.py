"""Table definitions and DDL generation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

# In dynamic mode, an overwrite replaces only the partitions being written, not the whole table.
OVERWRITE_OPTION = "partitionOverwriteMode"

# Codec for rows that are mostly JSON text, which the default codec compresses poorly.
TEXT_COMPRESSION = "zstd"


class Field(NamedTuple):
    name: str
    type: str
    comment: str = ""


def columns_to_fields(columns: Mapping[str, str]) -> tuple[Field, ...]:
    """Convert a source schema to table fields with the same names and types."""
    return tuple(Field(name, data_type) for name, data_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A Parquet table definition. Partition columns are integers; the first is a yyyyMMdd date."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ("imp_date",)
    sort_by: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def data_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.partition_by]

    @property
    def day_column(self) -> str:
        return self.partition_by[0]

    def create_statement(self, table_name: str, location: str | None = None) -> str:
        """Build the ``CREATE TABLE IF NOT EXISTS`` statement for the given table name."""
        columns_ddl = ", ".join(
            f"{column} {data_type}"
            + (f" COMMENT {to_sql_literal(comment)}" if comment else "")
            for column, data_type, comment in self.fields
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet"
        ]
        options = [f"{OVERWRITE_OPTION} 'dynamic'"] if self.partition_by else []
        if self.compression:
            options.append(f"compression {to_sql_literal(self.compression)}")
        if options:
            clauses.append(f"OPTIONS ({', '.join(options)})")
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(self.partition_by)})")
        if location:
            clauses.append(f"LOCATION {to_sql_literal(location)}")
        return " ".join([*clauses, f"COMMENT {to_sql_literal(self.comment)}"])


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
