"""Post times: the zone-less strings on the wire and the time axis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the arrival stamp put on a post: ISO date-time in whole seconds.
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


# A post time on the wire: yyyy-MM-dd, then 'T' or a space, then HH:mm with
# optional :ss and fraction, read as UTC. Date and time are captured, with at
# most six fraction digits (further digits are dropped).
_POST_TIME_PARTS = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)"
                    r"(?:(?<=\.\d{6})\d+)?$")


def parse_post_time(text: Column) -> Column:
    """Timestamp of a post-time string; null when missing or malformed."""
    normal = F.regexp_replace(text, _POST_TIME_PARTS, "$1 $2")
    return F.when(F.regexp_like(text, F.lit(_POST_TIME_PARTS)),
                  F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm[:ss][.SSSSSS]")))


def stamp(clock: Column) -> Column:
    """Arrival stamp of a post: the clock in UTC as yyyy-MM-ddTHH:mm:ss."""
    return F.date_format(clock, STAMP_FORMAT)


def floor_time(ts: Column, width_s: int | Column) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``width_s`` seconds."""
    micros = F.unix_micros(ts)
    width = F.lit(width_s).cast("long") * F.lit(1_000_000) if isinstance(width_s, int) \
        else width_s.cast("long") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)
