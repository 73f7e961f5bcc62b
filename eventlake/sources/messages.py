"""Stream the message feed from Parquet files or a Kafka topic."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import epoch_micros, timestamp_lit
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.session import configure, balanced_task_count
from eventlake.sources.files import MAX_BYTES_PER_TRIGGER, stream_parquet
from eventlake.storage import Location

MAX_MESSAGES_PER_TRIGGER = 50_000_000
# Target Parquet bytes per task. Messages grow about 20x when decompressed and parsed.
TASK_BYTES = 4 << 20

# Maximum multiple of TASK_BYTES that a task may receive if the feed grows after the stream starts.
_HEADROOM = 4
# Adjacent messages fall in the same windows and compress well, so repartition them in blocks.
_ROWS_PER_BLOCK = 64
_KAFKA_SCHEME = "kafka://"
_OFFSET_BITS = 48


@dataclass(frozen=True)
class BatchLimits:
    """Maximum micro-batch size: in bytes for file sources, and in messages for Kafka."""

    file_bytes: int = MAX_BYTES_PER_TRIGGER
    messages: int = MAX_MESSAGES_PER_TRIGGER


def stream_messages(
    spark: SparkSession,
    source: str,
    since: datetime | None = None,
    files_per_increment: int | None = None,
    increments: BatchLimits = BatchLimits(),
) -> DataFrame:
    """Stream messages published at or after ``since`` from a path or ``kafka://SERVERS/TOPIC``."""
    if is_topic(source):
        options = kafka_options(source, since, increments.messages)
        reader = configure(spark).readStream.format("kafka")
        messages = from_kafka_records(reader.options(**options).load())
    else:
        messages = stream_feed(
            spark, source, files_per_increment, increments.file_bytes
        )
        messages = messages.select(MESSAGE_SCHEMA.names)
    return (
        messages.filter(F.col("publish_time") >= timestamp_lit(since))
        if since
        else messages
    )


def stream_feed(
    spark: SparkSession,
    path: str,
    files_per_increment: int | None,
    max_batch_bytes: int,
) -> DataFrame:
    """Stream Parquet messages with ``file`` and ``row_no``, in balanced partitions of bounded size.

    A scan cannot split a row group and sizes its tasks by compressed bytes. Without repartitioning,
    a few skewed tasks would each parse and hold gigabytes of messages while other cores sit idle.
    """
    feed = Location.of(spark, path)
    sizes = (
        [feed.size()] if feed.is_file() else sorted(feed.files().values(), reverse=True)
    )
    if files_per_increment:
        largest_batch_bytes = sum(sizes[:files_per_increment])
    else:
        largest_batch_bytes = max([min(sum(sizes), max_batch_bytes), *sizes[:1]])
    num_tasks = balanced_task_count(spark, largest_batch_bytes, TASK_BYTES)
    limits = files_per_increment, min(
        max_batch_bytes, _HEADROOM * num_tasks * TASK_BYTES
    )
    messages = stream_parquet(spark, path, MESSAGE_SCHEMA, *limits).select(
        "*", *source_position_columns()
    )
    return messages.repartition(
        num_tasks, "file", F.expr(f"row_no div {_ROWS_PER_BLOCK}")
    )


def source_position_columns() -> tuple[Column, Column]:
    """Return columns for a message's source path (``file``) and row index (``row_no``)."""
    return F.expr("_metadata.file_path AS file"), F.expr(
        "_metadata.row_index AS row_no"
    )


def is_topic(address: str) -> bool:
    return address.startswith(_KAFKA_SCHEME)


def parse_topic_address(address: str) -> tuple[str, str]:
    """Parse ``kafka://SERVERS/TOPIC`` into bootstrap servers and a topic."""
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {_KAFKA_SCHEME}SERVERS/TOPIC, got {address}")
    return servers, topic


def kafka_options(
    address: str,
    since: datetime | None = None,
    max_offsets: int = MAX_MESSAGES_PER_TRIGGER,
) -> dict[str, str]:
    """Build Kafka source options that start at ``since``, or at the earliest offset if unset."""
    servers, topic = parse_topic_address(address)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
    }
    options["maxOffsetsPerTrigger"] = str(max_offsets)
    if since is None:
        return options | {"startingOffsets": "earliest"}
    return options | {
        "startingTimestamp": str(epoch_micros(since) // 1000),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    ``message_id`` combines the partition and offset, and ``producer`` comes from a header.
    """
    return records.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        "timestamp AS publish_time",
        "string(key) AS ordering_key",
        "string(get(filter(headers, header -> header.key = 'producer'), 0).value) AS producer",
        "coalesce(value, X'') AS data",
    )
