from itertools import product

import pytest

from rankflow import Sources
from rankflow.jobs import daily, ingest
from rankflow.sources.schemas import APP_ACTIONS, TRADE_ORDERS
from tests.support.compare import assert_same_rows
from tests.support.deliveries import CSV_COLUMNS, csv_line, write_delivery, json_line
from tests.support.tables import (
    DAY,
    make_action,
    make_sources,
    order,
    make_minimal_tables,
)


def test_valid_actions_round_trip_and_malformed_lines_are_quarantined_verbatim(
    warehouse, tmp_path
):
    valid_actions = [
        *[
            make_action(
                item_idx="", udf_kv='{\n"a":"直播间😀\\\r', at=f"{DAY} 10:00:00.000001"
            )
        ]
        * 2,
        make_action(None, None, udf_kv=None, event_time=None, at=f"{DAY - 2} 23:59"),
    ]
    # These malformed lines are synthetic test data.
    line = json_line(make_action())
    malformed = [
        line[:-1],
        line + line,
        line + "}",
        line + " x",
        f"[{line}]",
        "",
        "null",
        "{}",
    ]
    malformed += [
        line + suffix
        for suffix in (',"x":1', ',"complete":true}', "]}", f",{line}", ",null")
    ]
    malformed += [
        json_line(make_action(goods_id="x")),
        json_line(make_action(imp_hour=2021113100)),
    ]
    write_delivery(
        tmp_path / f"load_date={DAY}", [*map(json_line, valid_actions), *malformed]
    )
    ingest.ingest_action_log(warehouse, str(tmp_path))

    expected = [
        (*(row[c] for c in APP_ACTIONS), row["imp_hour"] // 100, DAY)
        for row in valid_actions
    ]
    log_df = warehouse.read(ingest.ACTION_LOG)
    assert_same_rows(log_df.drop("cid", "slot"), expected)
    file_uri = f"file:{tmp_path}/load_date={DAY}/part-0"
    assert_same_rows(
        warehouse.read(ingest.ACTION_QUARANTINE),
        [(DAY, file_uri, raw) for raw in malformed],
    )


def test_action_ingestion_is_idempotent_and_feeds_position_job(
    spark, warehouse, tmp_path
):
    tables = make_minimal_tables(DAY)
    on_time_line, late_line = map(json_line, tables.pop("app_actions"))
    write_delivery(tmp_path / f"load_date={DAY}", [on_time_line, "{"])
    write_delivery(tmp_path / f"load_date={DAY + 1}", [late_line])
    for day in (DAY, DAY + 1, DAY):
        ingest.ingest_action_log(warehouse, str(tmp_path), day)

    summary_df = ingest.summarize_action_loads(warehouse).select(
        "load_date", "quarantined", "stored"
    )
    assert_same_rows(summary_df, [(DAY, 1, 1), (DAY + 1, 0, 1)])
    actions_df = Sources.from_database(spark, warehouse.database).app_actions
    sources = make_sources(spark, **tables).replace(app_actions=actions_df)
    ranks_df = daily.store_position_ranks(sources, warehouse, DAY)
    assert_same_rows(
        ranks_df, [(DAY, "Show", "mug", 1.0, 1), (DAY, "Show", "lamp", 2.0, 2)]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_ingestion_preserves_special_characters(warehouse, tmp_path, line_end):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "\\N", "😀", "#", "\0"]
    texts = sorted({"".join(triple) for triple in product(tokens, repeat=3)})
    rows = [order(text, cid=cid) for text in texts for cid in ("", None)]
    write_delivery(
        tmp_path / f"imp_date={DAY}",
        [",".join(CSV_COLUMNS), *map(csv_line, rows)],
        line_end,
    )
    ingest.ingest_trade_orders(warehouse, str(tmp_path), line_end=line_end)
    expected = [tuple(row[name] for name in TRADE_ORDERS) for row in rows]
    assert_same_rows(warehouse.read(ingest.ACCEPTED_ORDERS), expected)


def test_orders_are_validated_and_reload_overwrites_partition_in_both_tables(
    warehouse, tmp_path
):
    header = ",".join(CSV_COLUMNS)
    cases = [
        (order(None, 0), "no_product"),
        (order(product_num=0, order_pay_time=None), "bad_units"),
        (order(order_pay_time="2021-02-30 10:00:00"), "bad_pay_time"),
        (order(product_num="many"), "malformed"),
        (order("", order_pay_time=None, is_order_pay_today=None), "accepted"),
    ]
    next_day_order = order(day=DAY + 1)
    write_delivery(
        tmp_path / f"imp_date={DAY}", [header, *(csv_line(row) for row, _ in cases)]
    )
    write_delivery(
        tmp_path / f"imp_date={DAY + 1}", [header, csv_line(next_day_order)], "\r\n"
    )
    ingest.ingest_trade_orders(warehouse, str(tmp_path))

    def assert_loaded(expected):
        loaded_df = ingest.read_loaded_orders(warehouse).select(
            "order_id", "order_status", "outcome"
        )
        assert_same_rows(
            loaded_df, [(row["order_id"], "paid", outcome) for row, outcome in expected]
        )

    assert_loaded([*cases, (next_day_order, "accepted")])
    corrected_order = order()
    write_delivery(tmp_path / f"imp_date={DAY}", [header, csv_line(corrected_order)])
    ingest.ingest_trade_orders(warehouse, str(tmp_path), DAY)
    assert_loaded([(corrected_order, "accepted"), (next_day_order, "accepted")])


def test_rejects_csv_with_mismatched_header(warehouse, tmp_path):
    write_delivery(
        tmp_path / f"imp_date={DAY}",
        [",".join(reversed(CSV_COLUMNS)), csv_line(order())],
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        ingest.ingest_trade_orders(warehouse, str(tmp_path))
