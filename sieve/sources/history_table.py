"""A type-2 history that change batches are merged into.

The table is cut into buckets by a hash of the key.  A merge replays all changes of the buckets that
its batches touch and writes these buckets anew, beside the earlier ones; all others stay as they are.  So a change that
arrives late still takes its place in time, and the result doesn't depend on how changes were
batched.

One row appended to the ledger ends a merge: it names the batches applied and the buckets written.
Readers take each bucket from the last merge in the ledger that wrote it, so a merge that breaks off
is never seen and can be run again.  Batches in the ledger are skipped.  Files of earlier merges are kept.

Layout: ``baseline``, ``changes`` and ``versions`` by run and bucket, and ``ledger``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import scd


class HistoryTable:
    """The history below ``path`` of the ``attributes`` of each ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, attributes: list[str], buckets: int = 32) -> None:
        self.spark, self.path, self.key, self.attributes, self.buckets = spark, path.rstrip("/"), key, attributes, buckets

    def _ledger(self) -> list:
        """A row for each merge, in order."""
        try:
            return self.spark.read.parquet(f"{self.path}/ledger").orderBy("number").collect()
        except AnalysisException:  # there is none yet
            return []

    def _write(self, rows: DataFrame, part: str) -> None:
        bucket = F.pmod(F.xxhash64(F.col(self.key).cast("string")), F.lit(self.buckets)).cast("int")
        rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{part}")

    def _read(self, part: str, runs: list[str], schema: str) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, run string, bucket int").option("basePath", f"{self.path}/{part}")
        return reader.parquet(*(f"{self.path}/{part}/run={run}" for run in runs))

    def merge(self, baseline: DataFrame, changes: DataFrame) -> list:
        """Apply the batches of ``changes`` (with op, changed_at, change_id and batch_ts) that haven't been
        applied yet, and return their times.  The first merge starts the table from ``baseline``, one
        row for each key; later ones don't read it."""
        ledger, run = self._ledger(), f"r{uuid.uuid4().hex}"
        applied = {x for merge in ledger for x in merge["batches"]}
        keyed = changes.where(F.col(self.key).isNotNull())
        batches = sorted((r[0] for r in keyed.select("batch_ts").distinct().collect() if r[0] not in applied), key=lambda x: (x is not None, x))  # as many as loads
        if ledger and not batches:
            return []
        new = self.spark.createDataFrame([(x,) for x in batches], "at timestamp")
        pending = keyed.join(F.broadcast(new), keyed["batch_ts"].eqNullSafe(new["at"]), "left_semi")
        self._write(pending, f"changes/run={run}")
        kinds = lambda df: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        start = baseline.select(self.key, *self.attributes, F.col("updated_at"))
        if not ledger:
            self._write(start, f"baseline/run={run}")
        runs = [merge["run"] for merge in ledger] + [run]
        touched = list(range(self.buckets)) if not ledger else [r[0] for r in self._read("changes", [run], kinds(pending)).select("bucket").distinct().collect()]
        here = F.col("bucket").isin(touched)
        known = self._read("baseline", runs[:1], kinds(start)).where(here).drop("run", "bucket")
        log = self._read("changes", runs, kinds(pending)).where(here).drop("run", "bucket")
        self._write(scd.history(known, log, self.key, self.attributes), f"versions/run={run}")
        row = self.spark.createDataFrame([(len(ledger), run, batches, touched)], "number int, run string, batches array<timestamp>, buckets array<int>")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        return batches

    def read(self, baseline: DataFrame) -> DataFrame:
        """All versions: the key, its attributes, valid_from, valid_to and is_current.  ``baseline`` gives their types."""
        last = {bucket: merge["run"] for merge in self._ledger() for bucket in merge["buckets"]}
        types = dict(baseline.dtypes)
        schema = ", ".join(f"`{c}` {types[c]}" for c in (self.key, *self.attributes)) + ", valid_from timestamp, valid_to timestamp, is_current boolean"
        valid = F.lit(False)
        for run in sorted(set(last.values())):
            valid = valid | ((F.col("run") == run) & F.col("bucket").isin([b for b, r in last.items() if r == run]))
        return self._read("versions", sorted(set(last.values())), schema).where(valid).drop("run", "bucket")
