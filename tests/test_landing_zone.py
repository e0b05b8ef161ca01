"""The whole landing load: its laws, a second run, and a run that fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieve.plans import landing_zone
from sieve.plans.landing_zone import LandingLoad, LoadFailed, load_landing_zone
from sieve.sources.landing import read_table


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    name = "landing_test"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp('landing')}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_load_balances_and_a_second_run_changes_nothing(spark, small, database):
    found = load_landing_zone(spark, small, database)
    log = {r.table_name: r for r in spark.table(f"{database}.load_log").collect()}
    for table, source in [("contacts", "contacts"), ("products", "product_feed"), ("orders", "order_headers"), ("order_lines", "order_lines")]:
        r = log[table]
        assert r.read == read_table(spark, small, source).count() == r.quarantined + r.superseded + r.written
        assert r.written == spark.table(f"{database}.{table}").count() > 0
        assert r.quarantined == spark.table(f"{database}.{table}_quarantine").where("reason is not null").count()
    lines = read_table(spark, small, "order_lines").withColumn("order_id", F.trim("order_id"))
    expected = lines.join(spark.table(f"{database}.orders"), "order_id", "left_semi").select("line_id").distinct()
    assert found.count() == found.select("line_id").distinct().count() == expected.count()

    before, files = sorted(map(str, found.collect())), {t: spark.table(f"{database}.{t}").inputFiles() for t in log}
    again = load_landing_zone(spark, small, database)
    assert sorted(map(str, again.collect())) == before
    assert {t: spark.table(f"{database}.{t}").inputFiles() for t in log} == files


def test_missing_contacts_and_products_leave_fields_empty(spark):
    """Made-up rows: one line without a known contact and product."""
    lines = spark.createDataFrame([(1, "A", "s1", 1.0, 2.0), (2, "A", "s2", 1.0, None)], "line_id long, order_id string, sku string, qty double, line_amount double")
    orders = spark.sql("select 'A' order_id, timestamp'2025-01-01' order_ts, 'closed' status, 7L contact_id")
    contacts, products = spark.sql("select 8L contact_id, 'KA' state_code"), spark.sql("select 's1' sku, 'Toys' category")
    found = landing_zone.line_facts(lines, orders, contacts, products).orderBy("line_id").collect()
    assert [(r.line_id, r.contact_id, r.state_code, r.category) for r in found] == [(1, 7, None, "Toys"), (2, 7, None, None)]


def test_an_empty_target_fails_the_run(spark, database):
    rows = spark.range(3).toDF("id")
    with pytest.raises(LoadFailed, match="3 rows read"):
        LandingLoad(spark, database).load("things", rows, F.lit(None).cast("string"), rows.where("id > 5"))
    assert not spark.catalog.tableExists(f"{database}.things")
    nothing = LandingLoad(spark, database).load("things", rows, F.lit("unwanted"), rows.where("id > 5"))
    assert nothing.count() == 0
