"""Streaming upsert of employee records into the current-employee store.

Records are read as a file stream; every micro-batch is merged into the store
with its epoch as batch id. The stream's checkpoint replays an unfinished epoch
after a stop, and the store skips epochs it has already committed, so each
record is applied exactly once. Lateness needs no watermark: a late record only
wins when it is newer by (extract_ts, received_at, record_id), and it is never
dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.schemas import EMPLOYEE_RECORDS
from ..sources.store import CurrentEmployeeStore


def run_current_stream(spark: SparkSession, source_dir: str, store_root: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Process the files available under `source_dir` into the store, then stop.

    Batches are named by the stream's own id, which its checkpoint keeps, and their
    epoch, so a stream with a new checkpoint adds its records to an existing store.
    """
    store = CurrentEmployeeStore(spark, store_root)
    reader = spark.readStream.schema(EMPLOYEE_RECORDS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge_batch(batch_df, epoch_id):
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.merge(batch_df, f"{stream_id}-{epoch_id}")

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return store, query
