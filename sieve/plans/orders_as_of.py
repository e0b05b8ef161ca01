"""Clean orders with their contact as it was when the order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.operators.asof import join_as_of
from sieve.plans.contacts import contact_history
from sieve.plans.orders import clean_orders_load
from sieve.session import run_dir


def orders_with_contact(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per clean order with the city and state its contact had at that time."""
    out_dir = out_dir or run_dir(spark, "orders_as_of")
    orders = clean_orders_load(spark, base, f"{out_dir}/orders").select("order_id", "order_ts", "contact_id")
    history = contact_history(spark, base, f"{out_dir}/contacts")
    return join_as_of(orders, "order_ts", "contact_id", history, ["city", "state_code"])
