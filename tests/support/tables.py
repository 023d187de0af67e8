"""Builders for small source tables. Rows have defaults, so tests set only the relevant columns."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rankflow import Sources
from rankflow.operators.groups import Groups
from rankflow.operators.keys import LIST_KEYS
from rankflow.sources.schemas import SOURCE_COLUMNS, to_ddl

DAY = 20211105

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_id_counter = count(1)


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Mapping]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    columns = dict(column.split() for column in schema.split(","))
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(columns, records), schema)


def make_ranked_lists(spark: SparkSession, rows: Sequence[tuple]) -> Groups:
    """Build ranked lists from (imp_date, cid_title, spu, r1, r2, r3) rows with optional units."""
    ranks_ddl = "r1_operation bigint, r2_product_num bigint, r3_recommendation bigint, units bigint"
    schema = f"imp_date bigint, cid_title string, spu string, {ranks_ddl}"
    return Groups.of(make_df(spark, schema, rows), LIST_KEYS)


def make_sources(spark: SparkSession, **tables: Sequence[Mapping]) -> Sources:
    """Build Sources from the given rows; unspecified tables are empty."""

    def read_table(name: str) -> DataFrame:
        columns = SOURCE_COLUMNS[name]
        return spark.createDataFrame(
            make_arrow_table(columns, tables.get(name, [])), to_ddl(columns)
        )

    return Sources(spark, read_table)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SOURCE_COLUMNS[table_name], rows), path)


def write_sources(folder: Path, **tables: Sequence[Mapping]) -> str:
    for name in SOURCE_COLUMNS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_action(
    goods_id=1, item_idx="0", cid="c", at=f"{DAY} 10:00", **columns
) -> dict:
    """Build a goods card impression row; ``columns`` overrides the defaults."""
    event_time = datetime.fromisoformat(at)
    hour = int(event_time.strftime("%Y%m%d%H"))
    return {
        "event_id": next(_id_counter),
        "imp_hour": hour,
        "ei": "imp",
        "pgid": "page_goods_list_h5",
        "eid": "goods_card",
        "goods_id": goods_id,
        "item_idx": item_idx,
        "udf_kv": f'{{"cur_pg":{{"cid":"{cid}"}}}}',
        "user_id": 1,
        "event_time": event_time,
        "load_hour": hour,
        **columns,
    }


def order(product_title="mug", product_num=1, day=DAY, **columns) -> dict:
    """Build an order row paid at noon on ``day``; ``columns`` overrides the defaults."""
    return {
        "order_id": next(_id_counter),
        "imp_date": day,
        "product_title": product_title,
        "product_num": product_num,
        "cid": "c",
        "order_pay_time": str(datetime.fromisoformat(f"{day} 12:00")),
        "is_order_pay_today": 1,
        "user_id": 1,
        "goods_id": 1,
        "order_status": "paid",
        **columns,
    }


def content(cid="c", b_title="Show", day=DAY, hour=23) -> dict:
    return {"imp_hour": day * 100 + hour, "cid": cid, "b_title": b_title}


def make_goods_snapshot(goods_id=1, title="mug", day=DAY) -> dict:
    return {"imp_date": day, "goods_id": goods_id, "title": title}


def make_spu_mapping(product_title, spu_title) -> dict:
    return {"product_title": product_title, "spu_title": spu_title}


def make_grade(
    spu="mug", value=0.5, name="Show", kind="video_interest", day=DAY
) -> dict:
    return {
        "imp_date": day,
        "prefer_type": kind,
        "prefer_name": name,
        "spu": spu,
        "grade": value,
    }


def make_minimal_tables(*days: int) -> dict[str, list[dict]]:
    """Build daily impressions, orders and grades for one title that displays a mug above a lamp."""
    return {
        "app_actions": [
            make_action(goods_id, str(goods_id - 1), at=f"{day} 10:00")
            for day in days
            for goods_id in (1, 2)
        ],
        "content_snapshots": [content(day=day) for day in days],
        "goods_snapshots": [
            make_goods_snapshot(*item, day)
            for day in days
            for item in [(1, "mug"), (2, "lamp")]
        ],
        "trade_orders": [
            order(*sale, day) for day in days for sale in [("mug", 1), ("lamp", 5)]
        ],
        "preference_grades": [
            make_grade(*grade, day=day)
            for day in days
            for grade in [("mug", 0.2), ("lamp", 0.9)]
        ],
    }
