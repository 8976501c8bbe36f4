"""Publishing readings as wire messages to a topic (Kafka), or to a folder standing in for one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millstream.operators.ingest import encode_readings


def publish_readings(readings: DataFrame, kafka_options: dict | None = None, path: str | None = None,
                     checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Write readings (a table or a stream) as unkeyed JSON messages.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the messages
    go to Kafka, where a task that Spark runs again sends its messages again:
    consumers can drop repeats by ``eventId``, which stays the same. Otherwise
    they go to Parquet under ``path``. A batch write replaces the folder; a stream
    appends through a file sink whose commit log keeps re-run batches from adding
    messages twice.
    """
    msgs = encode_readings(readings).select("value")
    if not readings.isStreaming:
        if kafka_options:
            msgs.write.format("kafka").options(**kafka_options).save()
        else:
            msgs.write.mode("overwrite").parquet(path)
        return None
    writer = msgs.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if kafka_options:
        return writer.format("kafka").options(**kafka_options).start()
    return writer.format("parquet").option("path", path).start()
