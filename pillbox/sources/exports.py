"""Bulk-loading tab-separated table exports with declared schemas.

An export holds one line per row, fields in column order separated by tabs;
null is \\N, booleans are t and f, dates yyyy-MM-dd, timestamps
yyyy-MM-dd HH:mm:ss[.ffffff], decimals plain text, and a backslash, tab,
newline or carriage return inside text is written as \\\\, \\t, \\n, \\r.

Lines are split by the job itself (the CSV reader turns an empty field into
null even with a null marker set), every field is cast to its declared type,
and a line that does not parse -- wrong field count or a value that does not
cast -- goes to a quarantine table with the reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import SPECS, STORED_TABLES, TableSpec, read_tables
from ..operators.checks import integrity_audit

NULL_MARK = "\\N"


def unescape(field: Column) -> Column:
    """Undo the export's backslash escapes, left to right.

    The text is split on escaped backslashes first, so that '\\\\n' (an escaped
    backslash followed by n) is not read as a newline; the other escapes are
    undone inside the pieces, which are then joined with single backslashes.
    Most texts hold no backslash and are taken as they are.
    """
    pieces = F.split(field, r"\\\\", -1)
    fixed = F.transform(pieces, lambda p: F.replace(F.replace(F.replace(
        p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(field, F.lit("\\")), F.array_join(fixed, "\\")).otherwise(field)


def parse_field(raw: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return unescape(raw)
    if isinstance(data_type, T.BooleanType):
        return F.when(raw == "t", F.lit(True)).when(raw == "f", F.lit(False))
    if isinstance(data_type, T.DateType):
        return F.when(raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), raw.try_cast("date"))
    if isinstance(data_type, T.TimestampNTZType):
        pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
        return F.when(raw.rlike(pattern), raw.try_cast("timestamp_ntz"))
    return raw.try_cast(data_type)


def load_export(spark: SparkSession, path: str, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines with reason) from one table export."""
    n = len(spec.columns)
    df = spark.read.text(path).select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("_f"))
    raw = {f.name: F.when(F.size("_f") == n, F.nullif(F.get("_f", F.lit(i)), F.lit(NULL_MARK))) for i, f in enumerate(spec.schema.fields)}
    df = df.select("line", F.size("_f").alias("_found"), *[raw[c].alias(f"_raw_{c}") for c in spec.columns])
    df = df.select("*", *[parse_field(F.col(f"_raw_{f.name}"), f.dataType).alias(f.name) for f in spec.schema.fields])
    errors = F.concat_ws("; ", *[F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"bad {c}")) for c in spec.columns])
    reason = F.when(F.col("_found") != n, F.format_string(f"expected {n} fields, found %d", "_found")).otherwise(F.nullif(errors, F.lit("")))
    # Rows are kept or quarantined after they are counted, so the optimizer can't repeat the parsing in the filter for every use of a field.
    df = df.withColumn("reason", reason).observe(f"{spec.name} export", F.count(F.lit(1)).alias("lines"))
    loaded = df.where(F.col("reason").isNull()).select(*spec.columns)
    quarantined = df.where(F.col("reason").isNotNull()).select(
        F.lit(spec.name).alias("table_name"), "line", "reason")
    return loaded, quarantined


def load_exports(spark: SparkSession, folder: str, out_dir: str, names=STORED_TABLES) -> DataFrame:
    """Load every table export `folder/<table>.tsv`, write the typed tables,
    the quarantine and the integrity audit of the loaded tables under
    `out_dir`, and return one summary row per table."""
    summary = []
    for name in names:
        loaded, quarantined = load_export(spark, f"{folder}/{name}.tsv", SPECS[name])
        loaded.write.mode("error").parquet(f"{out_dir}/tables/{name}.parquet")
        quarantined.write.mode("error").parquet(f"{out_dir}/quarantine/{name}")
        rows = spark.read.parquet(f"{out_dir}/tables/{name}.parquet").count()
        bad = spark.read.parquet(f"{out_dir}/quarantine/{name}").count()
        summary.append((name, rows + bad, rows, bad))
    integrity_audit(read_tables(spark, f"{out_dir}/tables"), names).write.mode("error").parquet(
        f"{out_dir}/violations")
    return spark.createDataFrame(
        summary, "table_name string, lines_read bigint, rows_loaded bigint, rows_quarantined bigint")
