"""Idempotent alert outbox. A failed delivery never blocks other alerts."""

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, sha2

from crewlens.schemas import STRING
from crewlens.sinks.releases import OutputFolder

log = logging.getLogger(__name__)

# Called on an executor with an alert's id and JSON payload. A retried task may call it again with
# the same id.
Notifier = Callable[[str, str], None]

_ATTEMPTS_TABLE = "attempts"


def post_alerts(
    outbox: OutputFolder, alerts: DataFrame, notify: Notifier | None = None
) -> DataFrame:
    """Post new alerts to the outbox and return the posted records that match the input.

    Alerts are keyed by a hash of `payload`, so reruns are idempotent, while updated metrics for
    the same department create a new alert. If `notify` raises, the error is stored and logged,
    and the alert is retried on the next run.
    """
    keyed_alerts = alerts.withColumn("alert_id", sha2("payload", 256))
    pending = keyed_alerts
    if outbox.releases:
        pending = keyed_alerts.join(read_posted_alerts(outbox), "alert_id", "left_anti")
    with outbox.publish() as release:
        attempts = release.append(
            _ATTEMPTS_TABLE, pending.withColumn("error", _attempt_delivery(notify))
        )
    if notify and (failure_count := attempts.where(col("error").isNotNull()).count()):
        log.warning(
            "%d alerts failed; see %s",
            failure_count,
            outbox.latest().location(_ATTEMPTS_TABLE),
        )
    return (
        read_posted_alerts(outbox)
        .join(keyed_alerts, "alert_id", "left_semi")
        .select(*alerts.columns)
    )


def read_posted_alerts(outbox: OutputFolder) -> DataFrame:
    """Read all successfully posted alerts from the outbox."""
    return outbox.read_all(_ATTEMPTS_TABLE).where(col("error").isNull()).drop("error")


def read_failed_alerts(outbox: OutputFolder) -> DataFrame:
    """Read all failed delivery attempts, including the `error` column."""
    return outbox.read_all(_ATTEMPTS_TABLE).where(col("error").isNotNull())


def _attempt_delivery(notify: Notifier | None) -> Column:
    if notify is None:
        return lit(None).cast(STRING)

    def try_notify(alert_id: str, payload: str) -> str | None:
        try:
            notify(alert_id, payload)
        except Exception as error:
            return repr(error)
        return None

    @arrow_udf(STRING)
    def deliver(ids: pa.Array, payloads: pa.Array) -> pa.Array:
        return pa.array(
            list(map(try_notify, ids.to_pylist(), payloads.to_pylist())), pa.string()
        )

    return deliver.asNondeterministic()("alert_id", "payload")
