"""Batch timestamps and their minute labels."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_INTERVAL = "1 minute"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def batch_end(ts: Column, interval: str = DEFAULT_INTERVAL) -> Column:
    """End of the tumbling window holding ``ts``, aligned to the epoch.

    A file that arrives at 19:03:00.000000 belongs to the batch stamped 19:04,
    which is when a live run with this trigger interval would pick it up.
    """
    return F.window(ts, interval).end


def _utc_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts.cast("timestamp"))


def minute_label(batch_ts: Column) -> Column:
    """24-hour ``HH:mm`` label of a batch's time in UTC, whatever the session's zone.

    It is worked out from the instant itself: a detour over local times would
    lose the hour that a zone skips or repeats when its clocks change.
    """
    minute = F.floor(_utc_seconds(batch_ts) / 60) % 1440
    return F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)


def batch_key(batch_ts: Column) -> Column:
    """Path-safe UTC text key of a batch (``20260516T1904``), for partition folders."""
    day = F.date_from_unix_date(F.floor(_utc_seconds(batch_ts) / 86400).cast("int"))
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit("T"),
                    F.replace(minute_label(batch_ts), F.lit(":"), F.lit("")))


def instant(moment: str | dt.datetime) -> Column:
    """A point in time; text or a datetime without a zone is UTC."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((moment - EPOCH) // dt.timedelta(microseconds=1)))
