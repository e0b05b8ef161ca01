"""Readers for landing files by extension, and folder reads into one dataset per file.

CSV, TSV, JSON (arrays or multi-line), JSON lines, XML, Parquet and ORC use Spark's own
sources.  Spark has none for HTML pages and workbooks; such files are refused.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPARK_FORMATS = {
    ".csv": ("csv", {"header": "true", "inferSchema": "true"}),
    ".tsv": ("csv", {"header": "true", "inferSchema": "true", "sep": "\t"}),
    ".json": ("json", {"multiLine": "true"}),
    ".jsonl": ("json", {}),
    ".ndjson": ("json", {}),
    ".parquet": ("parquet", {}),
    ".orc": ("orc", {}),
}

def extension(path: str) -> str:
    return os.path.splitext(path.rstrip("/"))[1].lower()


def read_file(spark: SparkSession, path: str, row_tag: str | None = None) -> DataFrame:
    """Read one landing file by its extension."""
    ext = extension(path)
    if ext == ".xml":
        return spark.read.format("xml").option("rowTag", row_tag or "row").load(path)
    if ext in SPARK_FORMATS:
        fmt, opts = SPARK_FORMATS[ext]
        return spark.read.format(fmt).options(**opts).load(path)
    raise ValueError(f"{path} can't be read: export it to CSV, JSON, XML, Parquet or ORC")


def read_jsonl_lenient(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines where a line that is not a JSON object is kept as ``{"value": line}``.

    Lines are read as text and parsed with Spark's JSON-to-variant parser; good lines keep
    their object, bad ones become a one-field object, so no line is lost."""
    lines = spark.read.text(path)
    v = F.try_parse_json("value")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    record = F.when(is_object, F.to_json(v)).otherwise(F.to_json(F.struct(F.col("value").alias("value"))))
    return lines.select(record.alias("record"), (~is_object).alias("is_corrupt"))


def flatten_json(df: DataFrame, max_depth: int = 4) -> DataFrame:
    """Rows of the first array-of-objects field found (depth-first, up to ``max_depth``
    levels of nested structs), with the scalar fields of the levels above kept as columns.
    Frames without such an array are returned with nested structs expanded one level."""
    from pyspark.sql import types as T

    def find(schema: T.StructType, prefix: list[str], depth: int):
        for f in schema.fields:
            if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                return prefix + [f.name]
        if depth < max_depth:
            for f in schema.fields:
                if isinstance(f.dataType, T.StructType):
                    hit = find(f.dataType, prefix + [f.name], depth + 1)
                    if hit:
                        return hit
        return None

    path = find(df.schema, [], 1)
    top_scalars = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType))]
    if path is None:
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StructType):
                cols += [F.col(f"`{f.name}`.`{s.name}`").alias(f"{f.name}_{s.name}") for s in f.dataType.fields]
            else:
                cols.append(F.col(f"`{f.name}`"))
        return df.select(*cols)
    array_col = ".".join(f"`{p}`" for p in path)
    exploded = df.select(*[F.col(f"`{c}`") for c in top_scalars], F.explode_outer(F.col(array_col)).alias("_rec"))
    record_fields = exploded.schema["_rec"].dataType.fieldNames()
    return exploded.select(
        *[F.col(f"`{c}`").alias(f"meta_{c}") for c in top_scalars],
        *[F.col(f"_rec.`{c}`").alias(c) for c in record_fields],
    )


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A database table through Spark's JDBC source, read in parallel ranges of a numeric
    column when one is given (the database then serves ``partitions`` concurrent queries)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files directly inside ``folder`` (via Hadoop's file system API)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if not s.getPath().getName().startswith(("_", ".")))


def read_folder(spark: SparkSession, folder: str, row_tag: str | None = None) -> dict[str, DataFrame]:
    """One dataset per file (or Spark output folder) in ``folder``, named after it.  A file of any
    other kind ends the read with its name."""
    return {os.path.basename(path.rstrip("/")): read_file(spark, path, row_tag) for path in list_files(spark, folder)}


def folder_summary(datasets: dict[str, DataFrame]) -> DataFrame:
    """(dataset, format, rows, columns) per dataset read from a folder."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(extension(name).lstrip(".")).alias("format"), "rows",
            F.lit(len(df.columns)).alias("columns"))
        for name, df in datasets.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
