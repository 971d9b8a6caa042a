"""Continuous ingestion with Structured Streaming.

Landed payloads (Parquet files of landed responses, in landing order) are
read as a stream.  Each micro-batch runs the hourly ingestion (archive,
quarantine, staging merge, optional warehouse refresh) through
``foreachBatch``.  Progress is checkpointed by Spark.  Ingestion is repeatable,
so a batch replayed after a failure changes nothing, and several streams may
feed one warehouse in turn.  No watermark is
used: observations of any age are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.ingest import ingest_payloads
from skyledger.schemas import WEATHER_PAYLOADS
from skyledger.session import configure_session
from skyledger.sources.landing import read_landed_files
from skyledger.sources.tables import spread


def payload_stream(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files as a stream, oldest files first."""
    reader = spark.readStream.schema(WEATHER_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def ingest_batch_writer(root: str, refresh: bool = True):
    """The ``foreachBatch`` function that ingests one micro-batch into ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Streaming runs micro-batches on a session clone with adaptive
        # execution off; the batch work here is ordinary batch work, so the
        # job settings (adaptive execution included) are applied again.
        spark = configure_session(batch.sparkSession)
        ingest_payloads(spark, spread(batch), root, refresh=refresh, skip_stored_unkeyed=True)

    return write


def start_ingest_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                        refresh: bool = True, max_files_per_trigger: int | None = None,
                        available_now: bool = True,
                        processing_time: str | None = None,
                        raw_files: bool = False) -> StreamingQuery:
    """Start ingesting landed payload files into the warehouse at ``root``.

    With ``raw_files`` the folder holds JSON and JSON-lines files as they landed,
    else Parquet files of payload rows.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query runs continuously with ``processing_time`` triggers.
    """
    stream = (read_landed_files(spark, landing_dir, True, max_files_per_trigger) if raw_files
              else payload_stream(spark, landing_dir, max_files_per_trigger))
    writer = (stream.writeStream.foreachBatch(ingest_batch_writer(root, refresh))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
