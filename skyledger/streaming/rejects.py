"""Running count of rejected responses per reason over the landing stream.

A stateful streaming aggregation: the per-reason counts live in Spark's
checkpointed state store, so a restart resumes from the last committed
batch and a replayed batch is not counted twice.  The complete result is
written with ``foreachBatch`` by overwriting a small table, which is
idempotent.  Reasons are a fixed, small set, so the state stays tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.payloads import classify_payloads, keep_where
from skyledger.session import configure_session
from skyledger.streaming.ingest import payload_stream


def reject_counts(payloads: DataFrame) -> DataFrame:
    """Per reject reason: rejected payloads and the latest landing time among them.

    Works on a batch or a streaming frame of landed payloads.
    """
    rejected = keep_where(classify_payloads(payloads), F.col("reject_reason").isNotNull(),
                          ["reject_reason", "landed_at"])
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("landed_at").alias("last_landed_at"))


def start_reject_monitor(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, state_partitions: int = 4) -> StreamingQuery:
    """Keep the table at ``out_path`` equal to the reject counts of all landed payloads.

    The aggregation keeps one state entry per reason, and every task reduces
    its rows before the shuffle, so a few state partitions suffice at any
    input size.  They are set on a child session (same cluster, own SQL
    settings); the checkpoint keeps that number across restarts.
    """
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    counts = reject_counts(payload_stream(session, landing_dir, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
