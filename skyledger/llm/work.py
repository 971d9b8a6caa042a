"""Intermediate tables in the checkpoint folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below the session's checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs only the tasks it was running.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _PATHS[id(table)] = (table, path)
    return table


_PATHS: dict[int, tuple[DataFrame, str]] = {}  # where the tables that this process stored lie


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned, once nothing will read them any more."""
    for table in tables:
        _, path = _PATHS.pop(id(table))
        spark = table.sparkSession
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


def with_fixed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row, however often later steps use it.

    The optimizer copies plain columns into every use, lambdas included; it does
    not look through a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
