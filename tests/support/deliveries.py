"""Helpers for serialising rows as JSON or CSV lines and writing them to source files."""

import json
from datetime import datetime

from rankflow.sources.schemas import TRADE_ORDERS

CSV_COLUMNS = [name for name in TRADE_ORDERS if name != "imp_date"]


def write_delivery(target_dir, lines, line_terminator="\n"):
    target_dir.mkdir(parents=True, exist_ok=True)
    (target_dir / "part-0").write_bytes(
        "".join(line + line_terminator for line in lines).encode()
    )


def json_line(row):
    return json.dumps(row, default=datetime.isoformat, ensure_ascii=False)


def csv_line(row):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(format_field(row[name]) for name in CSV_COLUMNS)
