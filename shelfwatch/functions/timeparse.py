"""Event-time text as written by the producers.

Producers write ISO-8601 text: a date, ``T`` or one space, ``HH:MM:SS``, an optional fraction of
1 to 6 digits and an optional ``Z`` or ``+HH:MM`` / ``-HH:MM`` offset. Text without an offset is
UTC. Anything else (``14/03/2026 10:30``, ``not-a-date``, empty text) has no event time, and so
does text with impossible calendar values such as February 30th or hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted grammar, anchored: date, separator, time, optional fraction, optional zone.
ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_event_time(text) -> Column:
    """Parse event-time text into a TIMESTAMP (UTC instant); null when it does not conform.

    The text is rewritten into one canonical shape (six fraction digits, explicit offset) and
    parsed with a strict pattern, so invalid calendar values come out null instead of rolling over.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_PATTERN, i)

    zone = part(4)
    canonical = F.concat(
        part(1), F.lit("T"), part(2), F.lit("."), F.rpad(part(3), 6, "0"),
        F.when(zone.isin("", "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(t.rlike(ISO_PATTERN), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def iso_shape(text) -> Column:
    """Classify event-time text: 'null', 'offset', 'utc_z', 'naive' or 'invalid'."""
    t = _col(text)
    parsed = iso_event_time(t)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(t.rlike(r"[+-]\d{2}:\d{2}$"), F.lit("offset"))
        .when(t.endswith("Z"), F.lit("utc_z"))
        .otherwise(F.lit("naive"))
    )


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def epoch_bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    size = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((diff - diff % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")


def seconds_between(later, earlier) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def duckdb_iso_event_time(column: str) -> str:
    """The same event-time rule as SQL text for DuckDB (naive UTC result), for reference queries."""
    pattern = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
    return (f"(CASE WHEN regexp_full_match({column}, '{pattern}') "
            f"THEN timezone('UTC', try_cast({column} AS TIMESTAMPTZ)) END)")
