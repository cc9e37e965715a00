"""API accounting as a stream over the request log, which arrives late and repeated.

Each micro-batch goes through :func:`skillpulse.plans.accounting.process_api_requests`.
Requests already applied are skipped, whichever stream or batch brought them, so repeats, a
batch replayed after a restart and a stream begun anew count once; ``last_used`` is the
latest of the starting value and all applied requests, so late rows never move it backwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skillpulse import schemas
from skillpulse.plans.accounting import process_api_requests
from skillpulse.plans.warehouse import Warehouse


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Landed request-log files under ``path`` read as a stream."""
    reader = spark.readStream.schema(schemas.API_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_api_accounting(wh: Warehouse, stream: DataFrame, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the accounting stream; progress is kept in ``checkpoint`` for restarts."""
    writer = (
        stream.writeStream
        .foreachBatch(lambda df, _: process_api_requests(wh, df))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
