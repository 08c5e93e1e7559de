"""Running vandalism counts per party and month over a stream of revert-log files.

The aggregation state (one row per party and month) lives in the streaming
state store, so a restart from the checkpoint resumes exactly where the last
committed batch ended.  No watermark is set: late rows still count.  Each
batch rewrites the complete result table, so a replayed batch cannot double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.timefn import iso_instant, month_start
from revlens.schemas import REVERT_EVENTS
from revlens.session import prepare, work_path
from revlens.sources.tables import table_pattern


def party_month_counts(events: DataFrame) -> DataFrame:
    """Vandalism rows with a known time per party and month."""
    v = events.where(F.col("event_type") == "vandalism").withColumn("time", iso_instant("timestamp"))
    v = v.where(F.col("time").isNotNull())
    return v.groupBy("party_group", month_start(F.col("time")).alias("month")).agg(F.count(F.lit(1)).alias("n"))


def start(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files at ``source`` into the table at ``sink``."""
    prepare(spark)
    reader = spark.readStream.schema(REVERT_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = party_month_counts(reader.parquet(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything available at ``source`` and return the result table."""
    q = start(spark, source, sink, checkpoint, files_per_batch)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(sink)


def stream_party_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the revert log of ``root`` through the running counts."""
    base = work_path(spark, "party-counts")
    return run(spark, table_pattern(root, "revert_log"), f"{base}/sink", f"{base}/checkpoint")
