"""Golden records: one row for each person behind several contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators.components import group_by_shared_values
from sieve.plans.contacts import cleanse_contacts, latest_contacts
from sieve.session import run_dir
from sieve.sources.landing import read_table
from sieve.sources.sinks import write_and_read

SAME_DIGITS = r"^(\d)\1{9}$"


def merge_persons(contacts: DataFrame, person_of: DataFrame) -> DataFrame:
    """One row for each person_id of ``person_of`` (contact_id, person_id).  Each field comes from the
    latest contact that has it; of contacts equally late, from the one with the smallest id."""

    def latest(field: str) -> Column:
        known = F.struct(F.col("updated_at"), -F.col("contact_id"), F.col(field))
        return F.max(F.when(F.col(field) != "", known))[field].alias(field)

    grouped = contacts.join(person_of, "contact_id").groupBy("person_id")
    fields = [latest(x) for x in ("full_name", "email", "phone", "state_code")]
    return grouped.agg(F.count("*").alias("contact_count"), *fields, F.min("joined_on").alias("joined_on"))


def golden_contacts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row for each person among the clean contacts.  Contacts that share an e-mail address or a phone
    number are one person, also by way of others; ten equal digits are no phone number.  The person of
    each contact is written to ``person_of_contact``."""
    out_dir = out_dir or run_dir(spark, "persons")
    clean = cleanse_contacts(latest_contacts(read_table(spark, base, "contacts")), read_table(spark, base, "state_codes"))
    contacts = write_and_read(clean.withColumn("phone", F.when(~F.col("phone").rlike(SAME_DIGITS), F.col("phone"))), f"{out_dir}/contacts_clean")
    groups = group_by_shared_values(contacts, "contact_id", ["email", "phone"])
    person_of = write_and_read(groups.withColumnRenamed("group_id", "person_id"), f"{out_dir}/person_of_contact")
    return write_and_read(merge_persons(contacts, person_of), f"{out_dir}/persons")
