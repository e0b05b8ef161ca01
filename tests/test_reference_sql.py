"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from sieve.plans import checks, profiling, relationships

TABLES = ["contacts", "contact_changes", "order_headers", "order_lines", "product_feed", "landing_events",
          "state_codes", "mail_domains", "quality_rules"]

CASES = [
    (relationships.all_row_counts, relationships.ROW_COUNTS_SQL),
    (relationships.landing_orphans, relationships.ORPHAN_FOREIGN_KEYS_SQL),
    (relationships.order_id_sides, relationships.ORDER_ID_SIDES_SQL),
    (relationships.contact_sku_bridge, relationships.CONTACT_SKU_BRIDGE_SQL),
    (checks.conditional_rule_checks, checks.CONDITIONAL_RULES_SQL),
    (profiling.order_lines_correlations, profiling.ORDER_LINE_CORRELATIONS_SQL),
]


def normalise(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    base = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = normalise(con.execute(sql).fetchall())
    got_df = job(spark, base)
    got = normalise([tuple(r) for r in got_df.collect()])
    assert got == expected
