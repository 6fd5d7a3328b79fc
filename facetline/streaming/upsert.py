"""Streaming upsert: a file stream merged into a stored table per micro-batch.

Replayed and late rows are absorbed by the merge, never dropped: no watermark
or event-time cut-off applies. The stream's checkpoint commits a micro-batch
only after ``foreachBatch`` has merged it into the parts it touches, and the merge
is idempotent, so a restart that replays the last batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from facetline.plans.ingestion import Resource, complete_records, merge_stored, stored_table
from facetline.sinks.merge import TableStore
from facetline.sources.schemas import ddl


def landed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Landed Parquet data ``<table>*.parquet`` in ``folder``, single files or folders
    of part files, read as a stream with the table's declared schema; files landing
    later join the stream."""
    reader = spark.readStream.schema(ddl(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def start_upsert(stream: DataFrame, store: TableStore, res: Resource, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start merging ``stream`` into ``store``'s table of ``res``, one load per micro-batch."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_stored(store, res, complete_records(batch, res))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_upsert(spark: SparkSession, folder: str, store: TableStore, res: Resource, checkpoint: str,
               max_files: int | None = None) -> DataFrame:
    """Consume everything landed in ``folder`` so far and return the merged table."""
    query = start_upsert(landed_stream(spark, folder, res.table, max_files), store, res, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    table = stored_table(store, res)
    return spark.createDataFrame([], ddl(res.table)) if table is None else table
