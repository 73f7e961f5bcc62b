"""Detect incidents for the four threshold alerts and write their notifications to an outbox."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import HOUR, MINUTE
from eventlake.monitoring import alerts
from eventlake.operators.conformance import conform, is_nonconforming
from eventlake.operators.routing import is_valid
from eventlake.schemas import ORDERS
from eventlake.session import materialise
from eventlake.sinks.keyed import KeyedTable
from eventlake.storage import unique_name

ENVIRONMENTS = ("dev", "staging", "prod")
OPENED, CLOSED = "opened", "closed"

# Half-open time interval: [start, end).
Period = tuple[datetime, datetime]


@dataclass(frozen=True)
class DeploymentConfig:
    """Deployment environment and alert thresholds."""

    environment: str = "dev"
    max_errors: int = alerts.MAX_ERRORS_PER_MINUTE
    min_orders: int = alerts.MIN_ORDERS_PER_WINDOW
    max_backlog: int = alerts.MAX_BACKLOG

    def __post_init__(self) -> None:
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"the environment must be one of {', '.join(ENVIRONMENTS)}"
            )


@dataclass(frozen=True)
class AlertPolicy:
    """An alert whose incident closes when no window has fired for ``quiet_time``."""

    name: str
    severity: str
    quiet_time: timedelta
    window: timedelta = MINUTE
    worst: str = "max"

    def incidents(self, firing_windows: DataFrame, value_col: str) -> DataFrame:
        """Merge firing windows into incidents.

        The input has at most one window per minute, regardless of message volume.
        """
        window_spec = Window.partitionBy("policy").orderBy("window_start")
        window_end = F.col("window_start") + self.window
        continues_incident = F.col("window_start") < F.lag(
            window_end + self.quiet_time
        ).over(window_spec)
        return (
            firing_windows.withColumn("policy", F.lit(self.name))
            .withColumn("opens", ~continues_incident.eqNullSafe(True))
            .withColumn("incident", F.count_if("opens").over(window_spec))
            .groupBy("policy", "incident")
            .agg(
                F.min(window_end).alias("opened_at"),
                F.max(window_end + self.quiet_time).alias("closes_at"),
                F.lit(self.severity).alias("severity"),
                F.count("*").alias("n_windows"),
                F.expr(f"double({self.worst}({value_col})) AS worst_value"),
            )
            .drop("incident")
        )


ERROR_RATE = AlertPolicy("alert_error_rate", "critical", alerts.INCIDENT_QUIET_TIME)
LOW_THROUGHPUT = AlertPolicy(
    "alert_low_throughput", "warning", HOUR, alerts.THROUGHPUT_WINDOW, "min"
)
BACKLOG = AlertPolicy("alert_dlq_backlog", "warning", 2 * HOUR)
INSERT_ERRORS = AlertPolicy(
    "alert_insert_errors", "critical", alerts.INCIDENT_QUIET_TIME
)


def find_incidents(
    messages: DataFrame,
    dead_letters: DataFrame,
    throughput_period: Period,
    backlog_period: Period,
    deployment: DeploymentConfig = DeploymentConfig(),
) -> DataFrame:
    """Return the incidents for all alert policies, parsing the feed only once.

    Low throughput is monitored only in prod, since other environments are often idle.
    """
    minute = F.date_trunc("minute", "publish_time").alias("window_start")
    counts = materialise(
        conform(messages)
        .groupBy(
            minute, alerts.window_number(*throughput_period, LOW_THROUGHPUT.window)
        )
        .agg(
            F.count_if(~is_valid()).alias("n_errors"),
            F.count_if(is_valid() & is_nonconforming()).alias("n_failed"),
            F.count_if(F.col("route") == ORDERS.route).alias("n_orders"),
        )
    )

    def find_minutes_above(count_col: str, threshold: int) -> DataFrame:
        totals = counts.groupBy("window_start").agg(F.sum(count_col).alias("n"))
        return totals.filter(F.col("n") > threshold)

    backlog = alerts.detect_backlog(
        dead_letters, *backlog_period, deployment.max_backlog
    )
    incident_dfs = [
        ERROR_RATE.incidents(
            find_minutes_above("n_errors", deployment.max_errors), "n"
        ),
        INSERT_ERRORS.incidents(
            find_minutes_above("n_failed", alerts.MAX_FAILED_INSERTS), "n"
        ),
        BACKLOG.incidents(backlog.filter("firing"), "mean_backlog"),
    ]
    if deployment.environment == "prod":
        order_counts = counts.groupBy("number").agg(F.sum("n_orders").alias("n"))
        spark = messages.sparkSession
        window_size = LOW_THROUGHPUT.window
        windows = alerts.generate_windows(spark, *throughput_period, window_size)
        throughput = windows.join(order_counts, "number", "left").fillna(0)
        incident_dfs += [
            LOW_THROUGHPUT.incidents(
                throughput.filter(F.col("n") < deployment.min_orders), "n"
            )
        ]
    return reduce(DataFrame.unionByName, incident_dfs)


def enqueue_notifications(
    incidents: DataFrame,
    outbox: KeyedTable,
    deployment: DeploymentConfig = DeploymentConfig(),
) -> None:
    """Upsert one opening and one closing notification per incident, each to be sent at ``due_at``.

    Reruns create no duplicates. If an incident has continued, its closing notification is postponed.
    """
    changes_sql = (
        f"stack(2, '{OPENED}', opened_at, '{CLOSED}', closes_at) AS (change, due_at)"
    )
    labelled = incidents.withColumn("environment", F.lit(deployment.environment))
    notifications = labelled.selectExpr("*", changes_sql)
    outbox.create(
        notifications.schema, ["environment", "policy", "opened_at", "change"]
    )
    outbox.upsert(notifications, unique_name())
