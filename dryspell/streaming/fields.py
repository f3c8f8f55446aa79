"""Streaming ingest of ensemble field messages: the latest complete message per field key.

Spark keeps a small state per field key: its best message so far and the ids of all
its messages. Each micro-batch hands on the keys that it changed, which are merged
into the months of the table that they belong to. A month's folder serves all grids, so
that their number doesn't multiply the files. The state of a key is
whole, so a batch that is repeated after a restart writes the same rows again.

No watermark drops late messages. Keep the state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``) if it outgrows memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dryspell.operators.history import merge_stored
from dryspell.sources import sinks
from dryspell.sources.ensemble import FIELD_KEY, TILE_KEY, tile_lengths

PART = ["init_date"]
FIELDS = (
    "grid_id string, x_off int, y_off int, stream string, init_date date, member int, forecast_month int, "
    "n_vals int, received_ts timestamp, field_id long, n_messages long, batch long"
)


def field_states(messages: DataFrame) -> DataFrame:
    """Per field key, the longest and then latest message, and the number of distinct messages (``n_messages``)."""
    best = F.max(F.struct(F.size("vals").alias("n_vals"), "received_ts", "field_id")).alias("best")
    states = messages.groupBy(*FIELD_KEY).agg(best, F.collect_set("field_id").alias("seen"))
    return states.select(*FIELD_KEY, "best.*", F.size("seen").cast("long").alias("n_messages"))


def start(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run the stream, merging the fields that each batch changes into `table`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_stored(batch.withColumn("batch", F.lit(batch_id).cast("long")), table, PART, FIELD_KEY, ["batch"])

    writer = field_states(messages).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_partitions(spark, table, PART, FIELDS)


def accepted(spark: SparkSession, table: str) -> DataFrame:
    """The accepted field per key. A best message shorter than its tile's longest is truncated, and left out."""
    fields = stored(spark, table)
    complete = fields.join(tile_lengths(fields), TILE_KEY).where("n_vals = tile_len")
    return complete.select(*FIELD_KEY, "field_id", "received_ts", "n_messages")
