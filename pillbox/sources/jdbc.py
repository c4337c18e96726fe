"""Pulling an operational table from the live database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import SPECS


def read_jdbc_table(spark: SparkSession, url: str, name: str, partitions: int, properties: dict | None = None,
                    source_table: str | None = None) -> DataFrame:
    """Read one stored table over JDBC, split into `partitions` ranges of its key.

    The key's bounds are asked from the database first (one small query), so
    the ranges cover the table whatever its ids.  Each range is read by its
    own task; the result is cast to the declared schema, never inferred.
    """
    spec = SPECS[name]
    table = source_table or name
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({spec.key}) AS lo, MAX({spec.key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], spec.schema)
    df = spark.read.jdbc(url, table, column=spec.key, lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
