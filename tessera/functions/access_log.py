"""Column expressions for combined-log-format access lines.

Matching uses Java regular expressions (the engine behind ``rlike`` and
``regexp_extract``): an unanchored search that takes the leftmost match, lazy
quantifiers, ``.`` not crossing line breaks, ``\\d`` ASCII digits only.

A line *matches* when the pattern is found anywhere in it.  Because the status group
is exactly three digits whenever the pattern matches, ``status != ''`` is the match
test, so jobs that only need the status run a single regex search per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.schemas import LOG_FIELDS

# Combined log format: ip? client user [time] "request" status bytes "referer" "agent".
LOG_PATTERN = (r'(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) '
               r'"(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"')

# HTTP status classes, by the first digit 1 to 5 of the code.
STATUS_CLASSES = ("info", "success", "redirect", "client_error", "server_error")

# Report labels of the five classes, in class order.
REPORT_LABELS = ("HttpStatusInfo", "HttpStatusSuccess", "HttpStatusRedirect",
                 "HttpStatusClientError", "HttpStatusServerError")

# Every outcome a log line can have, in report order.
LINE_OUTCOMES = STATUS_CLASSES + ("unlisted", "no_match")

# One search that rewrites a matching line into its nine groups, NUL-separated.
# `^(?s:.*?)` tries start positions in the same order as an unanchored search, so the
# groups are those of the leftmost match; `(?s:.*)\z` then consumes the rest.
_SEP = "\u0000"
_FUSED_PATTERN = r"^(?s:.*?)" + LOG_PATTERN + r"(?s:.*)\z"
_FUSED_REPLACEMENT = "".join(_SEP + f"${i}" for i in range(1, 10))

_GROUP = {name: i + 1 for i, name in enumerate(LOG_FIELDS)}


def log_field(line: Column | str, name: str) -> Column:
    """One capture group as text; '' when the line does not match."""
    return F.regexp_extract(line, LOG_PATTERN, _GROUP[name])


def log_status(line: Column | str = "line") -> Column:
    """The status code of a matching line, '' for a line that does not match."""
    return log_field(line, "status")


def log_parts(line: Column | str = "line") -> Column:
    """All nine groups of a line as an array ``['', g1, ..., g9]``; any other size means
    the line does not match.

    One regex evaluation per line.  A line holding the NUL separator itself takes the
    slower path of one extraction per group, so the result is exact for every line.
    """
    line = F.col(line) if isinstance(line, str) else line
    fused = F.split(F.regexp_replace(line, _FUSED_PATTERN, _FUSED_REPLACEMENT), _SEP, -1)
    per_group = F.when(
        log_field(line, "status") != "",
        F.array(F.lit(""), *[log_field(line, n) for n in LOG_FIELDS]),
    ).otherwise(F.array(line))
    return F.when(F.instr(line, _SEP) == 0, fused).otherwise(per_group)


def parts_match(parts: Column | str = "parts") -> Column:
    """Whether a :func:`log_parts` array belongs to a matching line."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    return F.size(parts) == 10


def parts_field(parts: Column | str, name: str) -> Column:
    """A named field from :func:`log_parts`: NULL for a line that does not match, so a
    non-NULL ``status`` marks a matching line.  ``ip`` is also NULL when its optional
    group took no part."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    value = F.get(parts, _GROUP[name])
    return F.nullif(value, F.lit("")) if name == "ip" else value


def status_class(status: Column | str) -> Column:
    """HTTP status class from the first character: 1 info ... 5 server_error, else NULL."""
    first = F.substring(status, 1, 1)
    expr = None
    for digit, cls in enumerate(STATUS_CLASSES, start=1):
        cond = first == str(digit)
        expr = F.when(cond, cls) if expr is None else expr.when(cond, cls)
    return expr


def bytes_value(raw: Column | str) -> Column:
    """The size field as a number; NULL when it is no size or has more than 28 significant
    digits, which leaves room to add up ten billion sizes."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(is_size(raw), raw.try_cast("decimal(28,0)"))


def is_size(raw: Column) -> Column:
    """Whether a size field is only ASCII digits."""
    return F.coalesce(raw.rlike(r"^[0-9]+$"), F.lit(False))


_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
_TIME_PATTERN = (r"^\[(\d{2})/(" + "|".join(_MONTHS) + r")/(\d{4}):(\d{2}):(\d{2}):(\d{2}) "
                 r"([+-])(\d{2})(\d{2})\]$")


def utc_day(date_time: Column | str) -> Column:
    """UTC date of a ``[dd/Mon/yyyy:HH:MM:SS +hhmm]`` field; NULL when it is not exactly
    that shape or the fields do not form a valid time."""
    return day_of(epoch_seconds(date_time))


def day_of(seconds: Column | str) -> Column:
    """UTC date of seconds since the epoch."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def utc_hour(date_time: Column | str) -> Column:
    """Start of the UTC hour of a ``[dd/Mon/yyyy:HH:MM:SS +hhmm]`` field, as a timestamp;
    NULL when the field is not a valid time of that shape."""
    secs = epoch_seconds(date_time)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def epoch_seconds(date_time: Column | str) -> Column:
    """Seconds since the epoch of a ``[dd/Mon/yyyy:HH:MM:SS +hhmm]`` field (local time
    minus its offset); NULL when it is not exactly that shape or not a valid time."""
    dt = F.col(date_time) if isinstance(date_time, str) else date_time

    # Once the one regex has checked the shape, every field sits at a fixed position.
    def part(start: int, length: int) -> Column:
        return F.substring(dt, start, length)

    def num(start: int, length: int) -> Column:
        return part(start, length).try_cast("int")

    month = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]), part(5, 3)).cast("int")
    seconds, offset_minutes = num(20, 2), num(26, 2)
    local = F.try_make_timestamp(num(9, 4), month, num(2, 2), num(14, 2), num(17, 2), seconds,
                                 F.lit("UTC"))
    offset = (num(24, 2) * 3600 + offset_minutes * 60) * \
        F.when(part(23, 1) == "-", -1).otherwise(1)
    secs = F.unix_seconds(local) - offset
    # without a valid local time, the seconds are NULL already
    valid = (seconds < 60) & (offset_minutes < 60)
    return F.when(dt.rlike(_TIME_PATTERN), F.when(valid, secs))
