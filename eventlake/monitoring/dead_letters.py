"""Summaries of dead-letter queue contents and failure causes. Redeliveries are deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import digest, preview
from eventlake.functions.times import DAY, timestamp_lit, micros_between
from eventlake.operators.ordering import top_n_per_key
from eventlake.schemas import RETENTION_DAYS

RETENTION = timedelta(days=RETENTION_DAYS)


def normalize_error_message(message: Column | str) -> Column:
    """Reduce an error message to a pattern by replacing quoted text with ? and numbers with #."""
    return F.regexp_replace(F.regexp_replace(message, "(?s)'.*'", "?"), "[0-9]+", "#")


def summarize_error_patterns(dead_letters: DataFrame) -> DataFrame:
    """Return counts, time range and the earliest sample per error type and message pattern."""
    # Payloads are compared by digest, so they never have to be shuffled.
    deduplicated = (
        dead_letters.withColumn("payload", digest("raw_data"))
        .drop("raw_data")
        .distinct()
    )
    earliest = F.min(F.struct("timestamp", "letter_id", "error_message"))
    return deduplicated.groupBy(
        "error_type", normalize_error_message("error_message").alias("pattern")
    ).agg(
        F.count("*").alias("n_letters"),
        F.count_if(F.col("ack_time").isNull()).alias("n_unacked"),
        F.count_distinct("payload").alias("n_payloads"),
        earliest["timestamp"].alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        earliest["letter_id"].alias("sample_letter_id"),
        earliest["error_message"].alias("sample_message"),
    )


def get_latest_samples(dead_letters: DataFrame, samples_per_type: int = 5) -> DataFrame:
    """Return the latest unacknowledged dead letters for each error type."""
    output_cols = [
        "letter_id",
        "timestamp",
        "error_message",
        "raw_preview",
        "raw_length",
    ]
    preview_cols = {
        "raw_preview": preview("raw_data"),
        "raw_length": F.length("raw_data").cast("bigint"),
    }
    unacked = (
        dead_letters.filter("ack_time IS NULL")
        .withColumns(preview_cols)
        .select("error_type", *output_cols)
    )
    newest_first = [F.desc("timestamp"), F.desc("letter_id")]
    samples = top_n_per_key(
        unacked.distinct(),
        ["error_type"],
        newest_first,
        samples_per_type,
        "sample_rank",
    )
    return samples.select("error_type", "sample_rank", *output_cols)


def summarize_ageing(
    dead_letters: DataFrame, now: datetime, warning_period: timedelta = DAY
) -> DataFrame:
    """Aggregate dead letters by error type and state: handled, expired, expiring or waiting."""
    ack_time = F.col("ack_time")
    expiry = F.col("timestamp") + RETENTION
    as_of = timestamp_lit(now)
    state = (
        F.when((ack_time <= as_of) & (ack_time < expiry), "handled")
        .when(expiry <= as_of, "expired")
        .when(expiry <= as_of + warning_period, "expiring")
        .otherwise("waiting")
    )
    wait_us = F.greatest(
        micros_between("timestamp", F.least(ack_time, expiry, as_of)), F.lit(0)
    )
    deduplicated = dead_letters.select(
        "letter_id", "error_type", "timestamp", "ack_time"
    ).distinct()
    return deduplicated.groupBy("error_type", state.alias("state")).agg(
        F.count("*").alias("n_letters"),
        F.min("timestamp").alias("oldest"),
        F.avg(wait_us / 1e6).alias("mean_wait_seconds"),
    )
