"""Schemas of the six source tables, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

APP_ACTIONS = {
    "event_id": "bigint",
    "imp_hour": "bigint",
    "ei": "string",
    "pgid": "string",
    "eid": "string",
    "goods_id": "bigint",
    "item_idx": "string",
    "udf_kv": "string",
    "user_id": "bigint",
    "event_time": "timestamp_ntz",
    "load_hour": "bigint",
}

CONTENT_SNAPSHOTS = {"imp_hour": "bigint", "cid": "string", "b_title": "string"}

GOODS_SNAPSHOTS = {"imp_date": "bigint", "goods_id": "bigint", "title": "string"}

SPU_MAP = {"spu_title": "string", "product_title": "string"}

TRADE_ORDERS = {
    "order_id": "bigint",
    "imp_date": "bigint",
    "product_title": "string",
    "product_num": "bigint",
    "cid": "string",
    "order_pay_time": "string",
    "is_order_pay_today": "int",
    "user_id": "bigint",
    "goods_id": "bigint",
    "order_status": "string",
}

PREFERENCE_GRADES = {
    "imp_date": "bigint",
    "prefer_type": "string",
    "prefer_name": "string",
    "spu": "string",
    "grade": "double",
}

SOURCE_COLUMNS = {
    "app_actions": APP_ACTIONS,
    "content_snapshots": CONTENT_SNAPSHOTS,
    "goods_snapshots": GOODS_SNAPSHOTS,
    "spu_map": SPU_MAP,
    "trade_orders": TRADE_ORDERS,
    "preference_grades": PREFERENCE_GRADES,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
