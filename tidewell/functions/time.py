"""Date and time expressions: local date-times, instants and their text forms.

All arithmetic is on epoch microseconds or milliseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import json as J

# ISO local date-time: date, 'T', hours and minutes, optional seconds with an
# optional fraction of 1 to 9 digits.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"

# ISO instant in UTC: date, time with seconds, 0 to 9 fraction digits, then Z.
ISO_INSTANT_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"



def floor_div(x: Column, d: int) -> Column:
    """Floor division of an integral column, exact for negative values."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d)).cast("long")


_EPOCH_DATE = "DATE'1970-01-01'"
_DAY_US = 86_400_000_000


def ntz_to_micros(ntz: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01T00:00 of a ``timestamp_ntz``.

    Built from the date and the time fields only: Spark's timestamp
    arithmetic on local date-times consults the session time zone and moves
    times that fall in its daylight-saving gap."""
    days = F.datediff(ntz.cast("date"), F.expr(_EPOCH_DATE)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ntz)
    return (days * F.lit(_DAY_US) + F.hour(ntz).cast("long") * F.lit(3_600_000_000)
            + F.minute(ntz).cast("long") * F.lit(60_000_000) + (seconds * 1_000_000).cast("long"))


def local_to_instant(ntz: Column, utc_offset_hours: float = -7.0) -> Column:
    """Read a local date-time at a fixed UTC offset (no daylight saving) and
    return the instant, cut to whole milliseconds."""
    micros = ntz_to_micros(ntz) - F.lit(int(round(utc_offset_hours * 3_600_000_000)))
    return F.timestamp_millis(floor_div(micros, 1000))


def micros_to_ntz(micros: Column) -> Column:
    """The ``timestamp_ntz`` that many microseconds after 1970-01-01T00:00,
    assembled from its fields (see ``ntz_to_micros``)."""
    day = F.date_add(F.expr(_EPOCH_DATE), floor_div(micros, _DAY_US).cast("int"))
    in_day = F.pmod(micros, F.lit(_DAY_US))
    seconds = (F.pmod(in_day, F.lit(60_000_000)).cast("decimal(16,0)") / 1_000_000).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (in_day / F.lit(3_600_000_000)).cast("int"),
                                F.pmod((in_day / F.lit(60_000_000)).cast("long"), F.lit(60)).cast("int"),
                                seconds)


def instant_to_utc_ntz(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return micros_to_ntz(F.unix_micros(ts))


def day_in_zone(ts: Column, zone: str) -> Column:
    """The calendar day on which an instant falls in a named time zone."""
    return F.date_add(F.expr(_EPOCH_DATE), floor_div(F.unix_micros(F.from_utc_timestamp(ts, zone)), _DAY_US).cast("int"))


def day_start_in_zone(day: Column, zone: str) -> Column:
    """The instant at which a calendar day begins in a named time zone. Where
    clocks skip midnight, the day begins with the first time there is."""
    midnight = F.timestamp_micros(F.datediff(day, F.expr(_EPOCH_DATE)).cast("long") * F.lit(_DAY_US))
    return F.to_utc_timestamp(midnight, zone)


def truncate_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(floor_div(F.unix_micros(ts), 1000))


def parse_iso_local(text: Column) -> Column:
    """``timestamp_ntz`` from ISO local text; null unless the text is that form
    and names a real date-time. Fractions past microseconds are cut."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))


def parse_local_parts(parts: Column) -> Column:
    """``timestamp_ntz`` from a JSON array ``[y, m, d, h, mi]`` with optional
    seconds and nanoseconds (array<variant>); null when any part is not an
    integer or out of range."""
    n = F.size(parts)

    def part(i: int) -> Column:
        return J.as_long(F.element_at(parts, i + 1))

    all_ints = F.forall(parts, lambda x: J.is_integer(x))
    sec = F.when(n >= 6, part(5)).otherwise(F.lit(0))
    nanos = F.when(n >= 7, part(6)).otherwise(F.lit(0))
    ok = (n.between(5, 7) & all_ints & sec.between(0, 59) & nanos.between(0, 999_999_999)
          & part(0).between(1, 9999) & part(1).between(1, 12) & part(2).between(1, 31)
          & part(3).between(0, 23) & part(4).between(0, 59))
    seconds = (sec.cast("decimal(16,6)") + (floor_div(nanos, 1000).cast("decimal(16,6)") / 1_000_000)
               ).cast("decimal(16,6)")
    made = F.try_make_timestamp_ntz(part(0).cast("int"), part(1).cast("int"), part(2).cast("int"),
                                    part(3).cast("int"), part(4).cast("int"), seconds)
    return F.when(ok, made)


def parse_iso_instant_z(text: Column) -> Column:
    """Instant from ISO text in UTC ending in ``Z``; null for any other form."""
    body = parse_iso_local(F.regexp_replace(text, "Z$", ""))
    return F.when(text.rlike(ISO_INSTANT_Z_PATTERN), F.timestamp_micros(ntz_to_micros(body)))


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def _seconds_text(ntz: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a local date-time, from its fields (text
    formatting of local date-times consults the session time zone)."""
    return F.concat(_pad(F.year(ntz), 4), F.lit("-"), _pad(F.month(ntz), 2), F.lit("-"),
                    _pad(F.dayofmonth(ntz), 2), F.lit("T"), _pad(F.hour(ntz), 2), F.lit(":"),
                    _pad(F.minute(ntz), 2), F.lit(":"), _pad(F.second(ntz), 2))


def _utc_seconds_text(ms: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC of epoch milliseconds, by arithmetic."""
    day = F.date_add(F.expr(_EPOCH_DATE), floor_div(ms, 86_400_000).cast("int"))
    in_day = F.pmod(ms, F.lit(86_400_000))
    return F.concat(_pad(F.year(day), 4), F.lit("-"), _pad(F.month(day), 2), F.lit("-"),
                    _pad(F.dayofmonth(day), 2), F.lit("T"), _pad((in_day / 3_600_000).cast("int"), 2),
                    F.lit(":"), _pad(F.pmod((in_day / 60_000).cast("long"), F.lit(60)), 2), F.lit(":"),
                    _pad(F.pmod((in_day / 1000).cast("long"), F.lit(60)), 2))


def instant_text_millis(ts: Column) -> Column:
    """ISO text of an instant in UTC ending in Z, with three fraction digits
    when the milliseconds are not zero and none otherwise."""
    ms = F.pmod(F.unix_millis(ts), F.lit(1000))
    base = _utc_seconds_text(F.unix_millis(ts))
    return F.when(ms == 0, F.concat(base, F.lit("Z"))).otherwise(
        F.concat(base, F.lit("."), F.lpad(ms.cast("string"), 3, "0"), F.lit("Z")))


def iso_local_text(ntz: Column) -> Column:
    """ISO local text of a ``timestamp_ntz`` with microseconds."""
    micros = F.pmod(ntz_to_micros(ntz), F.lit(1_000_000))
    return F.when(ntz.isNotNull(), F.concat(_seconds_text(ntz), F.lit("."), _pad(micros, 6)))
