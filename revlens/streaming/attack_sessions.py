"""Attack sessions over a revert log that arrives as a stream.

Late rows count, and one late row can join two sessions, so no session is ever
closed for good.  Each micro-batch stores the few columns that sessions need in
a folder of its own number: a batch that is replayed after a stop replaces what
it had written, and nothing is lost or doubled.  Sessions are made from the
stored rows whenever they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.editorfn import vandal_id
from revlens.functions.timefn import iso_instant
from revlens.operators.sessions import attack_sessions
from revlens.schemas import REVERT_EVENTS
from revlens.session import prepare, work_path
from revlens.sources.sinks import fs_glob
from revlens.sources.tables import table_pattern

STORED = "page_title string, time timestamp, vandal_id string"


def run(spark: SparkSession, source: str, store: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in everything new at ``source`` and return the sessions so far."""
    prepare(spark)
    reader = spark.readStream.schema(REVERT_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source).where("event_type = 'vandalism'").select("page_title", iso_instant("timestamp").alias("time"), vandal_id().alias("vandal_id"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/batch={batch_id}")

    query = rows.where("time IS NOT NULL").writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep).trigger(availableNow=True).start()
    query.awaitTermination()
    stored = fs_glob(spark, f"{store}/batch=*")
    return attack_sessions(spark.read.schema(STORED).parquet(*stored) if stored else spark.createDataFrame([], STORED))


def stream_attack_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the revert log of ``root`` and return its attack sessions."""
    base = work_path(spark, "attack-sessions")
    return run(spark, table_pattern(root, "revert_log"), f"{base}/rows", f"{base}/checkpoint")
