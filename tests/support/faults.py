"""Helpers for injecting write failures and detecting which data files a job rewrote."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from rankflow import ALL_DAYS, Days, Warehouse
from rankflow.storage.table import Table


@contextmanager
def stopping_at(method: str, table_name: str) -> Iterator[None]:
    """Make a Warehouse write method fail for the given table and assert that the block raises."""
    original_write = getattr(Warehouse, method)

    def write_or_fail(warehouse: Warehouse, table: Table, *args, **kwargs) -> object:
        if table.name == table_name:
            raise RuntimeError("stopped for the test")
        return original_write(warehouse, table, *args, **kwargs)

    with mock.patch.object(Warehouse, method, write_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def list_data_files(warehouse: Warehouse, table: Table, *days: int) -> set[Path]:
    """List the Parquet files for the given days (default: all). Each write uses new file names."""
    selected_days = Days.of(days) or ALL_DAYS
    table_dir = Path(urlparse(warehouse.location).path, table.name)
    partitions = [
        p
        for p in table_dir.glob("*=*")
        if int(p.name.partition("=")[2]) in selected_days
    ]
    return {file for partition in partitions for file in partition.rglob("*.parquet")}
