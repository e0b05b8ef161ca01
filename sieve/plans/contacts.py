"""Contact loads: cleansed contact table, type-1 and type-2 dimensions, unknown members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import text as tx
from sieve.functions.dates import parse_date
from sieve.functions.ids import aadhaar_valid
from sieve.functions.phone import national_phone
from sieve.operators import cleaning, scd
from sieve.operators.domain import bounded_broadcast
from sieve.operators.duplicates import latest_per_key
from sieve.operators.metrics import one_row
from sieve.operators.relationships import one_sided_keys
from sieve.session import run_dir
from sieve.sources.history_table import HistoryTable
from sieve.sources.landing import read_table
from sieve.sources.sinks import append_table, write_and_read

CONTACT_ATTRIBUTES = ["full_name", "email", "phone", "city", "state_code"]


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """One raw row per non-null contact_id: latest updated_at, then latest ingested_at."""
    order = [F.col("updated_at"), F.col("ingested_at"), F.col("src_file"), F.col("email"), F.col("phone"), F.col("city")]
    return latest_per_key(contacts, F.col("contact_id"), order)


def cleanse_contacts(latest: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Standardised, validated contact rows."""
    states = bounded_broadcast(state_codes.select(F.col("state_code").alias("_state")).distinct())
    code = F.upper(tx.strip("state_code"))
    typed = latest.select(
        "contact_id",
        tx.collapse_ws(F.regexp_replace("full_name", r"[\x{00}-\x{1F}\x{7F}]", "")).alias("full_name"),
        cleaning.sanitize_email("email").alias("email"),
        national_phone("phone").alias("phone"),
        F.to_date(parse_date("joined_date")).alias("joined_on"),
        cleaning.to_boolean("is_active").alias("is_active"),
        code.alias("_code"),
        aadhaar_valid("aadhaar").alias("aadhaar_valid"),
        "updated_at",
    )
    joined = typed.join(states, typed["_code"] == states["_state"], "left")
    return joined.select(
        "contact_id", "full_name", "email", "phone", "joined_on", "is_active",
        F.col("_state").alias("state_code"), "aadhaar_valid", "updated_at",
    )


def clean_contacts_load(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cleanse the contact extract to one row per contact (written), quarantining rows
    without a key and logging read, quarantined and written counts."""
    out_dir = out_dir or run_dir(spark, "contacts_load")
    run_id = out_dir.rsplit("/", 1)[-1]
    raw = read_table(spark, base, "contacts")
    append_table(raw.where(F.col("contact_id").isNull()).withColumn("run_id", F.lit(run_id)), f"{out_dir}/contacts_quarantine")
    clean = write_and_read(cleanse_contacts(latest_contacts(raw), read_table(spark, base, "state_codes")), f"{out_dir}/contacts_clean")
    read = one_row(raw.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("contact_id").isNull()).alias("quarantined")))
    written = one_row(clean.agg(F.count(F.lit(1)).alias("written")))["written"]
    counts = spark.createDataFrame([("contacts", run_id, read["read"], read["quarantined"], written)],
                                   "table_name string, run_id string, read bigint, quarantined bigint, written bigint")
    append_table(counts, f"{out_dir}/run_log")
    return clean


def contact_key_diff(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Contact keys lost or gained between the raw extract and the cleaned table."""
    raw = read_table(spark, base, "contacts")
    clean = clean_contacts_load(spark, base, out_dir)
    diff = one_sided_keys(raw, clean, "contact_id", "lost", "new")
    return diff.select("contact_id", F.col("side").alias("status"))


def merged_history(spark: SparkSession, base: str, path: str) -> DataFrame:
    """The history of contacts below ``path`` after merging the change batches it doesn't have yet."""
    baseline = latest_contacts(read_table(spark, base, "contacts")).select("contact_id", *CONTACT_ATTRIBUTES, "updated_at")
    table = HistoryTable(spark, path, "contact_id", CONTACT_ATTRIBUTES)
    table.merge(baseline, read_table(spark, base, "contact_changes"))
    return table.read(baseline)


def contact_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Type-2 history of contacts.  Change batches are merged into the table in ``out_dir``; those that it
    has already change nothing."""
    return merged_history(spark, base, f"{out_dir or run_dir(spark, 'contacts_scd2')}/contacts_history")


def contact_current_state(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Current-state contacts: updates overwrite non-null values, inserts add, deletes remove.
    Change batches are merged into the table in ``out_dir``, which also keeps earlier versions."""
    versions = merged_history(spark, base, f"{out_dir or run_dir(spark, 'contacts_scd1')}/contacts_history")
    return scd.current_state(versions, "contact_id", CONTACT_ATTRIBUTES)


def unknown_contact_members(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """'Unknown' contact rows for order contact ids missing from contacts; appended to the
    contact dimension before facts are loaded."""
    out_dir = out_dir or run_dir(spark, "contacts_unknown")
    orders = read_table(spark, base, "order_headers").where(F.col("contact_id").isNotNull()).select("contact_id").distinct()
    known = read_table(spark, base, "contacts").where(F.col("contact_id").isNotNull()).select("contact_id").distinct()
    new_rows = orders.join(known, "contact_id", "left_anti").select(
        "contact_id", F.lit("Unknown").alias("full_name"), F.lit(True).alias("is_unknown")
    )
    append_table(new_rows, f"{out_dir}/contact_dimension")
    return spark.read.parquet(f"{out_dir}/contact_dimension")
