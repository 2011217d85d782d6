"""Ingesting the behaviour log from a relational database over JDBC.

Spark's JDBC source splits a read into ``num_partitions`` key ranges of one
integer column and reads them in parallel, one connection per range; the
first and last ranges are open-ended and the first also takes null keys, so
every source row is read exactly once whatever the bounds are.  The bounds
only shape the ranges; by default they are the column's minimum and maximum,
fetched with one aggregate query that runs inside the database.

Filters on the loaded DataFrame (``behavior = 'play'``, ``hours > 0``) are
pushed into each range's ``WHERE`` clause.  String columns must be plain
character types in the database: Spark cannot push an equality on a
character-large-object column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import ACTIVITY_SCHEMA


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def key_bounds(spark: SparkSession, url: str, table: str, column: str, options: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **options)
        .load()
        .collect()[0]
    )
    lo, hi = row[0], row[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    driver: str,
    partition_column: str = "activity_id",
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    schema: T.StructType = ACTIVITY_SCHEMA,
    fetch_size: int = 10_000,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``partition_column``,
    typed by ``schema`` (columns in the schema's order)."""
    extra = {"driver": driver, **(options or {})}
    lo, hi = bounds if bounds is not None else key_bounds(spark, url, table, partition_column, extra)
    df = (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=str(lo),
            upperBound=str(max(hi, lo + 1)),
            numPartitions=str(num_partitions),
            fetchsize=str(fetch_size),
            customSchema=_ddl(schema),
            **extra,
        )
        .load()
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_jdbc_table(df: DataFrame, output_path: str) -> None:
    """Store an ingested table as Parquet, replacing earlier content."""
    df.write.mode("overwrite").parquet(output_path)
