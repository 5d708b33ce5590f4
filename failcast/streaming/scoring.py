"""Continuous scoring: requests landing as files are answered once each.

The model bundle and feature contract are loaded once when the query
starts.  Each micro-batch is scored with the batch scorer and written to the
sink under its batch id with overwrite semantics, so a batch replayed after
a crash replaces its own partial output: together with the checkpointed
source offsets every request is answered exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from failcast.operators.requests import score_requests

REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, received_at timestamp, body string"


def start_scoring_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str, bundle,
                         features: list[str], max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream; returns the StreamingQuery."""
    stream = (spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_dir))

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = score_requests(batch, bundle, features)
        out.write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(sink_dir).drop("batch_id")
