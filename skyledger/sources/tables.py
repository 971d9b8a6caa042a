"""Parquet tables: locate, scan, create, append, replace.

A warehouse is a folder holding one Parquet table per name, at
``{root}/{name}.parquet`` (a single file or a folder of part files).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.timefns import on_utc_days, utc_date
from skyledger.schemas import TABLES
from skyledger.session import checkpoint_root

# Tables written partitioned by the UTC date of their observation time.  A
# row's key includes that time, so rows never move between partitions, and a
# merge only reads and rewrites the dates its batch touches.
DATE_PARTITIONED = {"current_weather": "observation_time",
                    "fact_weather_observation": "observation_time"}
DATE_PARTITION_COLUMN = "observation_date"
MONTH_PARTITION_COLUMN = "month"  # of the marts whose rows depend on earlier dates


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a table with its declared schema, columns in declared order.

    The explicit ``select`` keeps partition columns in place instead of at the end.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _filesystem(spark: SparkSession, path: str):
    """Hadoop's filesystem for ``path`` (the cluster's default one without a
    scheme) and the path in its form."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), where


def _listing(spark: SparkSession, path: str) -> list[str] | None:
    """Names directly below ``path``: none for a file, None when nothing is there."""
    fs, where = _filesystem(spark, path)
    if not fs.exists(where):
        return None
    if fs.getFileStatus(where).isFile():
        return []
    return [status.getPath().getName() for status in fs.listStatus(where)]


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table (file or folder) is at ``path``."""
    return _listing(spark, path) is not None


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` when none exists; True if created."""
    if table_exists(spark, path):
        as_folder(spark, path)
        return False
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return True


def _move(spark: SparkSession, old: str, new: str) -> None:
    fs, source = _filesystem(spark, old)
    if not fs.rename(source, _filesystem(spark, new)[1]):
        raise OSError(f"could not move {old} to {new}")


def as_folder(spark: SparkSession, path: str) -> None:
    """Turn a table that is a single file into a folder with that file, so it can grow.

    Frames that already read the file must be read anew.
    """
    fs, where = _filesystem(spark, path)
    if fs.exists(where) and fs.getFileStatus(where).isFile():
        aside = f"{path}.{uuid.uuid4().hex}"
        _move(spark, path, aside)
        fs.mkdirs(where)
        _move(spark, aside, f"{path}/part-first.parquet")
        spark.catalog.refreshByPath(path)


def append_table(df: DataFrame, path: str) -> None:
    as_folder(df.sparkSession, path)
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> None:
    """Replace a table's contents.

    With ``partition_by`` the rows are shuffled so each partition value lands
    in few files, and ``sort_within`` clusters rows inside them.  A frame that
    reads ``path`` itself must be materialised first (see ``materialize``).
    """
    writer_df = df
    if partition_by:
        writer_df = writer_df.hint("rebalance", *partition_by)
        if sort_within:
            writer_df = writer_df.sortWithinPartitions(*partition_by, *sort_within)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         sort_within: list[str] | None = None) -> None:
    """Rewrite only the partitions present in ``df``; others stay untouched."""
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used before a table is overwritten with rows computed from itself, and to
    keep retried tasks from recomputing long plans after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


class Warehouse:
    """The tables of one warehouse folder.

    Tables may be flat (as exported) or, for staging and the fact, partitioned
    by observation date (as this package writes them); reads handle both.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._layout: dict[str, bool] = {}

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def is_date_partitioned(self, name: str) -> bool:
        if name not in DATE_PARTITIONED:
            return False
        if name not in self._layout:
            names = _listing(self.spark, self.path(name))
            if names is None:
                return False
            self._layout[name] = any(n.startswith(f"{DATE_PARTITION_COLUMN}=") for n in names)
        return self._layout[name]

    def read(self, name: str, dates=None) -> DataFrame:
        """Scan a table; ``dates`` keeps only rows observed on those UTC dates
        (``None`` in the list selects rows without an observation time).
        On a date-partitioned table this prunes whole partitions."""
        schema = TABLES[name]
        if dates is None:
            return read_table(self.spark, self.path(name), schema)
        wanted = [d for d in dates if d is not None]
        with_null = len(wanted) != len(dates)
        if self.is_date_partitioned(name):
            full = T.StructType(schema.fields + [T.StructField(DATE_PARTITION_COLUMN, T.DateType())])
            df = self.spark.read.schema(full).parquet(self.path(name))
            day = F.col(DATE_PARTITION_COLUMN)
            cond = day.isin(wanted) if wanted else F.lit(False)
            if with_null:
                cond = cond | day.isNull()
        else:
            # Timestamp ranges reach the Parquet reader and skip row groups.
            df = read_table(self.spark, self.path(name), schema)
            ts = F.col(DATE_PARTITIONED[name])
            cond = on_utc_days(ts, wanted) if wanted else F.lit(False)
            if with_null:
                cond = cond | ts.isNull()
        return df.where(cond).select(*schema.names)

    def make_dated(self, name: str) -> None:
        """Give a flat table the date-partitioned layout, rows unchanged.

        The rows are written to a new folder, which then takes the table's
        place; the flat table stays beside it as ``{name}.flat-...``.  An empty
        table has no partitions yet and stays as it is.
        """
        path = self.path(name)
        if not table_exists(self.spark, path) or self.is_date_partitioned(name):
            return
        rows = read_table(self.spark, path, TABLES[name])
        if rows.isEmpty():
            return
        mark = uuid.uuid4().hex
        dated, flat = f"{self.root}/{name}.dated-{mark}", f"{self.root}/{name}.flat-{mark}"
        day = utc_date(F.col(DATE_PARTITIONED[name]))
        overwrite_partitions(rows.withColumn(DATE_PARTITION_COLUMN, day), dated,
                             [DATE_PARTITION_COLUMN])
        _move(self.spark, path, flat)
        _move(self.spark, dated, path)
        self.spark.catalog.refreshByPath(path)
        self._layout[name] = True

    def write_dates(self, name: str, df: DataFrame) -> None:
        """Rewrite the observation-date partitions present in ``df`` (a frame
        that does not read them, e.g. a materialised one)."""
        self.make_dated(name)
        ts = DATE_PARTITIONED[name]
        out = df.select(*TABLES[name].names).withColumn(DATE_PARTITION_COLUMN,
                                                        utc_date(F.col(ts)))
        overwrite_partitions(out, self.path(name), [DATE_PARTITION_COLUMN])
        self._layout[name] = True

    def append_dates(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, by observation date."""
        self.make_dated(name)
        ts = DATE_PARTITIONED[name]
        out = df.select(*TABLES[name].names).withColumn(DATE_PARTITION_COLUMN,
                                                        utc_date(F.col(ts)))
        (out.hint("rebalance", DATE_PARTITION_COLUMN).write.mode("append")
         .partitionBy(DATE_PARTITION_COLUMN).parquet(self.path(name)))
        self._layout[name] = True

    def has_months(self, name: str) -> bool:
        """The table is stored in one partition per month of its ``date``."""
        return any(n.startswith(f"{MONTH_PARTITION_COLUMN}=")
                   for n in _listing(self.spark, self.path(name)) or [])

    def replace_months(self, name: str, df: DataFrame) -> None:
        """Replace a table that has a ``date``, in one partition per month."""
        replace_table(self._with_month(name, df), self.path(name), [MONTH_PARTITION_COLUMN],
                      ["city_id", "date"])

    def write_months(self, name: str, df: DataFrame) -> None:
        """Rewrite the months present in ``df``, whole months of the table."""
        overwrite_partitions(self._with_month(name, df), self.path(name), [MONTH_PARTITION_COLUMN],
                             ["city_id", "date"])

    @staticmethod
    def _with_month(name: str, df: DataFrame) -> DataFrame:
        return df.select(*TABLES[name].names, F.trunc("date", "month").alias(MONTH_PARTITION_COLUMN))

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def ensure(self, name: str) -> bool:
        """Create the table empty if absent; one with a partitioned layout gets that layout."""
        if name not in DATE_PARTITIONED:
            return ensure_table(self.spark, self.path(name), TABLES[name])
        if table_exists(self.spark, self.path(name)):
            self.make_dated(name)
            return False
        schema = T.StructType(TABLES[name].fields
                              + [T.StructField(DATE_PARTITION_COLUMN, T.DateType())])
        (self.spark.createDataFrame([], schema).write.mode("ignore")
         .partitionBy(DATE_PARTITION_COLUMN).parquet(self.path(name)))
        return True

    def append(self, name: str, df: DataFrame) -> None:
        append_table(df.select(*TABLES[name].names), self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
        replace_table(df.select(*TABLES[name].names), self.path(name), partition_by, sort_within)

    def row_count(self, name: str) -> int:
        return self.read(name).count()


def bootstrap_warehouse(spark: SparkSession, source_root: str, root: str,
                        names: list[str]) -> Warehouse:
    """Load exported tables into a warehouse folder in this package's layout.

    Staging and the fact are written partitioned by observation date; the
    other tables are copied as they are.
    """
    source, target = Warehouse(spark, source_root), Warehouse(spark, root)
    for name in names:
        df = source.read(name)
        if name in DATE_PARTITIONED:
            target.append_dates(name, df)
        else:
            target.append(name, df)
    return target


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when its scan yields fewer.

    Parsing a response body costs far more than moving it, so a few large
    files of bodies are worth one shuffle; inputs already split finer than
    that are left alone.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
