"""Compute paid units per title and SPU from order change records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.functions.calendar import day_of
from rankflow.functions.parsing import pay_time
from rankflow.operators import catalogs
from rankflow.operators.impressions import attach_title
from rankflow.operators.keys import ENTRY_KEYS
from rankflow.sources.tables import Sources

REFUNDED = "refunded"


def is_payment_record() -> Column:
    """Check whether an order row is flagged as the payment record; never null."""
    return F.col("is_order_pay_today").eqNullSafe(1)


def has_pay_time() -> Column:
    """Check whether an order row has a parseable pay time."""
    return pay_time(F.col("order_pay_time")).isNotNull()


def is_same_day_payment() -> Column:
    """Check whether an order row's pay time falls on its imp_date; null if it is unparseable."""
    return day_of(pay_time(F.col("order_pay_time"))) == F.col("imp_date")


def filter_paid_orders(trade_orders: DataFrame) -> DataFrame:
    """Keep the same-day payment records from a table or a stream."""
    return trade_orders.where(is_payment_record() & is_same_day_payment())


def get_refunds(trade_orders: DataFrame) -> DataFrame:
    """Return the distinct (imp_date, order_id) pairs of refund records."""
    refunded_orders = trade_orders.where(F.col("order_status") == REFUNDED)
    return refunded_orders.select("imp_date", "order_id").distinct()


def _attach_spu(orders: DataFrame, spu_map: DataFrame) -> DataFrame:
    # Unlike impressions, orders do not fan out on duplicate mapping rows.
    return (
        orders.where(F.col("product_title").isNotNull())
        .join(catalogs.deduplicate_mapping(spu_map), "product_title", "left")
        .withColumns(
            {"spu": catalogs.spu_or_title(), "mapped": F.col("spu_title").isNotNull()}
        )
    )


def enrich_paid_orders(sources: Sources) -> DataFrame:
    """Join paid order rows to titles and SPUs, returning one row per combination of matches."""
    with_spu = _attach_spu(filter_paid_orders(sources.trade_orders), sources.spu_map)
    return attach_title(with_spu, catalogs.get_daily_content(sources)).select(
        "order_id", "imp_date", "cid_title", "spu", "product_num", "mapped"
    )


def product_totals(paid: DataFrame) -> DataFrame:
    """Sum units per day, cid and product title, as an additive partial aggregate."""
    grouped_by_product = paid.groupBy("imp_date", "cid", "product_title")
    return grouped_by_product.agg(F.sum("product_num").alias("product_num"))


def units_sold(totals: DataFrame, sources: Sources) -> DataFrame:
    """Roll up `product_totals` into ``tot_product_num`` per day, title and SPU."""
    joined_df = attach_title(
        _attach_spu(totals, sources.spu_map), catalogs.get_content_counts(sources)
    )
    total_units = F.sum(F.col("product_num") * catalogs.multiplicity_or_one("titlings"))
    return joined_df.groupBy(*ENTRY_KEYS).agg(total_units.alias("tot_product_num"))


def compute_daily_units(sources: Sources) -> DataFrame:
    """Compute units sold per day, title and SPU for all paid orders in the sources."""
    return units_sold(product_totals(filter_paid_orders(sources.trade_orders)), sources)
