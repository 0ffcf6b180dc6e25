"""Time expressions: ISO-8601 event times, latencies and epoch conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.numeric import div_round, scaled

# ISO-8601 send times: offset or 'Z' required, fraction of up to six digits optional.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_event_time(ts: Column) -> Column:
    """The instant of an ISO-8601 text with offset or 'Z'; null when null, '' or unreadable."""
    return F.try_to_timestamp(ts, F.lit(ISO_PATTERN))


def latency_us(processed_at: Column, event_time: Column) -> Column:
    """Processing minus event time in microseconds; 0 without an event time."""
    return F.when(event_time.isNull(), F.lit(0).cast("long")).otherwise(
        F.unix_micros(processed_at) - F.unix_micros(event_time))


def us_to_ms(us: Column, decimals: int = 2) -> Column:
    """Microseconds as milliseconds rounded half away from zero to ``decimals`` places."""
    scale = 10 ** decimals
    return scaled(div_round(us, 1000 // scale if scale <= 1000 else 1), scale)
