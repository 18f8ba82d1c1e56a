"""Read the rating feed as a stream and run streaming queries that resume from a checkpoint."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.tables import EVENT_SCHEMA, RATING_COLUMNS
from halfstar.sources.text_files import file_stream

MAX_BATCH_BYTES = 8 * 2**30

STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming query copies the session config on start, so only one at a time may temporarily override it.
_query_start_lock = Lock()


def read_rating_stream(
    spark: SparkSession, data_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream deduplicated events with a non-null rating from `rating_events`.

    Events can arrive years late and must not be dropped, so there is no watermark and state is kept for
    every event. Deduplication uses an aggregation because streaming `dropDuplicates` shuffles all
    duplicates of an event to one task. An event is new if it has appeared in only one micro-batch.
    """
    reader = file_stream(spark, max_batch_bytes).schema(EVENT_SCHEMA)
    # Using a glob allows the path to be either a single file or a directory.
    events = reader.parquet(f"{data_dir}/{{rating_events.parquet}}").where(
        F.isnotnull("rating")
    )
    timestamped = events.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped.groupBy("event_id", *RATING_COLUMNS)
        .agg(is_new.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def process_available_batches(
    stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call `batch_fn` on each micro-batch of data that has arrived since the last run, then stop.

    After a failure, the uncommitted batch is replayed with the same rows and batch ID.
    Unless the session configures a state store provider, RocksDB is used so that state can exceed memory.
    """
    conf = stream.sparkSession.conf
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
    )
    with _query_start_lock:
        is_provider_set = STATE_STORE_CONFIG_KEY in conf.getAll
        if not is_provider_set:
            conf.set(STATE_STORE_CONFIG_KEY, ROCKSDB_STATE_STORE_PROVIDER)
        try:
            query = writer.trigger(availableNow=True).start()
        finally:
            if not is_provider_set:
                conf.unset(STATE_STORE_CONFIG_KEY)
    query.awaitTermination()
