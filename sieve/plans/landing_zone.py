"""The whole landing load: contacts, products, orders and order lines as catalog tables, parents first.

Each run writes its tables under names of its own.  Only when all of them hold what they should do
the views ``contacts``, ``products``, ``orders``, ``order_lines`` and ``order_line_facts`` move on to
them, so readers never see half a load, and a run that fails changes nothing.  Where a table comes out as
it was, the view stays with the earlier one and the new one is dropped.  Rejected rows and counts are
appended to tables, under the batch id of the run.

Rows are counted while they are written.  Tables that views have left are kept; dropping them is up to
whoever keeps the catalog.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sieve.functions import text as tx
from sieve.plans.contacts import cleanse_contacts, latest_contacts
from sieve.plans.orders import clean_orders, validated_orders
from sieve.plans.products import DEFAULT_VALUES, INVALID_VALUES, latest_products
from sieve.session import run_dir
from sieve.sources.landing import read_table

LOG = "load_log"
FACTS = "order_line_facts"


class LoadFailed(Exception):
    """A table of the run isn't what it should be; nothing was replaced."""


class Written(NamedTuple):
    """A table of this run: its full name, number of rows, and a digest of all of them."""

    table: str
    rows: int
    digest: int


class LandingLoad:
    """One run of the load into a database of the catalog."""

    def __init__(self, spark: SparkSession, database: str) -> None:
        self.spark, self.database, self.batch = spark, database, uuid.uuid4().hex
        self.written: dict[str, Written] = {}

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows as a new table, counted on the way."""
        counts, target = Observation(), self.name(f"{table}_{self.batch}")
        digest = F.coalesce(F.bit_xor(F.xxhash64(*rows.columns)), F.lit(0))
        rows.observe(counts, F.count(F.lit(1)).alias("rows"), digest.alias("digest")).write.saveAsTable(target)
        self.written[table] = Written(target, counts.get["rows"], counts.get["digest"])
        return self.spark.table(target)

    def load(self, table: str, raw: DataFrame, reason: Column, clean: DataFrame) -> DataFrame:
        """Quarantine the rows of ``raw`` that have a reason, write the ``clean`` ones, and log the counts."""
        counts, rejected = Observation(), F.col("reason").isNotNull()
        judged = raw.withColumn("reason", reason).observe(counts, F.count(F.lit(1)).alias("read"), F.count_if(rejected).alias("quarantined"))
        judged.where(rejected).withColumn("batch_id", F.lit(self.batch)).write.mode("append").saveAsTable(self.name(f"{table}_quarantine"))
        loaded = self.write(table, clean)
        read, quarantined, written = counts.get["read"], counts.get["quarantined"], self.written[table].rows
        superseded = read - quarantined - written
        row = [(self.batch, table, read, quarantined, superseded, written)]
        log = self.spark.createDataFrame(row, "batch_id string, table_name string, read bigint, quarantined bigint, superseded bigint, written bigint")
        log.write.mode("append").saveAsTable(self.name(LOG))
        if superseded < 0 or read > quarantined and not written:
            raise LoadFailed(f"{table}: {read} rows read, {quarantined} quarantined, but {written} written")
        return loaded

    def publish(self) -> None:
        """Move the views on to the tables of this run that differ from those before."""
        for table, new in self.written.items():
            view, digests = self.name(table), self.name("published_tables")
            known = self.spark.catalog.tableExists(f"{self.database}.published_tables")
            last = self.spark.table(digests).where(F.col("table_name") == table).orderBy(F.col("published_at").desc()).first() if known else None
            if last and (last["rows"], last["digest"]) == (new.rows, new.digest) and self.spark.catalog.tableExists(f"{self.database}.{table}"):
                self.spark.sql(f"DROP TABLE {new.table}")
                continue
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {new.table}")
            row = self.spark.createDataFrame([(table, self.batch, new.rows, new.digest)], "table_name string, batch_id string, rows bigint, digest bigint")
            row.withColumn("published_at", F.current_timestamp()).write.mode("append").saveAsTable(digests)


def line_facts(lines: DataFrame, orders: DataFrame, contacts: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its order, and the state of the contact and the category of the product, if known."""
    ordered = lines.select("line_id", "order_id", "sku", "qty", "line_amount").join(orders.select("order_id", "order_ts", "status", "contact_id"), "order_id")
    joined = ordered.join(contacts.select("contact_id", "state_code"), "contact_id", "left").join(products.select("sku", "category"), "sku", "left")
    return joined.select("line_id", "order_id", "order_ts", "status", "contact_id", "state_code", "sku", "category", "qty", "line_amount")


def load_landing_zone(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Load all landing tables below ``base`` into a database of the catalog (by default a new one in the
    shared folder) and return the joined order lines.  Lines of orders that aren't loaded are quarantined."""
    if database is None:
        folder = run_dir(spark, "landing_zone")
        database = f"landing_{folder.rsplit('/', 1)[-1]}"
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{folder}'")
    run = LandingLoad(spark, database)

    raw = read_table(spark, base, "contacts")
    missing_id = F.when(F.col("contact_id").isNull(), F.lit("missing_contact_id"))
    contacts = run.load("contacts", raw, missing_id, cleanse_contacts(latest_contacts(raw), read_table(spark, base, "state_codes")))

    raw = read_table(spark, base, "product_feed")
    keyless = tx.is_blank_or_null("sku")
    lookup = lambda rows: spark.createDataFrame(rows, "column_name string, value string")
    products = run.load("products", raw, F.when(keyless, F.lit("missing_sku")), latest_products(raw.where(~keyless), lookup(INVALID_VALUES), lookup(DEFAULT_VALUES)))

    raw = read_table(spark, base, "order_headers")
    judged = validated_orders(raw)
    invalid = F.when(~F.col("is_valid"), F.array_join("reasons", ","))
    orders = run.load("orders", judged.select(*raw.columns, "reasons", "is_valid"), invalid, clean_orders(raw, judged)[0])

    raw = read_table(spark, base, "order_lines")
    trimmed = raw.withColumn("order_id", tx.strip("order_id")).withColumn("sku", tx.strip("sku"))
    known = trimmed.join(orders.select("order_id", F.lit(True).alias("is_loaded")), "order_id", "left").select(*raw.columns, "is_loaded")
    unusable = F.when(F.col("line_id").isNull(), F.lit("missing_line_id")).when(F.col("is_loaded").isNull(), F.lit("order_not_loaded"))
    lines = run.load("order_lines", known, unusable, known.where(unusable.isNull()).select(*raw.columns).dropDuplicates(["line_id"]))

    facts = run.write(FACTS, line_facts(lines, orders, contacts, products))
    if run.written[FACTS].rows != run.written["order_lines"].rows:
        raise LoadFailed(f"{run.written['order_lines'].rows} order lines, but {run.written[FACTS].rows} joined ones")
    run.publish()
    return spark.table(run.name(FACTS))
