"""Column expressions that turn weather feed messages into typed hourly readings.

A message value is UTF-8 text of comma-separated tokens, no header and no quoting:

    0 station id, 1 year, 2 month, 3 day, 4 hour, 5 temperature, 6 dew point,
    7 pressure, 8 wind direction, 9 wind speed, 10 sky condition code,
    11 one-hour precipitation, 12 six-hour precipitation

Token 11 is read twice, as ``sky_condition_text`` (its text) and as
``one_hour_precip`` (its number), the way the readings table has always been loaded.
Token 12 may be missing or empty and then counts as 0.0.  Tokens after 12 are ignored.

One regular expression checks the shape of the whole line (which tokens are integers,
which are decimal numbers); the token values then come from plain casts.  Every check
is a column expression, so parsing runs inside whole-stage code generation with no
Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = "[ \\t]*"
# Integer token: optional sign and ASCII digits, blanks around allowed.
INT_TOKEN = _BLANKS + "[+-]?[0-9]+" + _BLANKS
# Decimal token: optional sign, fraction and exponent, or NaN / Infinity; blanks allowed.
NUMBER_TOKEN = (_BLANKS + "[+-]?(?:NaN|Infinity|(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)"
                "(?:[eE][+-]?[0-9]+)?)" + _BLANKS)

MIN_TOKENS = 12
# Precipitation must fit the exact decimal sums of the daily tables.
PRECIP_LIMIT = 1e14

INT_TOKENS = {"year": 1, "month": 2, "day": 3, "hour": 4, "wind_direction": 8,
              "sky_condition": 10}
NUMBER_TOKENS = {"temperature": 5, "dewpoint": 6, "pressure": 7, "wind_speed": 9,
                 "one_hour_precip": 11}


def _line_shape() -> str:
    kinds = {i: INT_TOKEN for i in INT_TOKENS.values()}
    kinds.update({i: NUMBER_TOKEN for i in NUMBER_TOKENS.values()})
    required = ",".join(kinds[i] for i in range(1, MIN_TOKENS))
    optional = "(?:,(?:" + NUMBER_TOKEN + ")?(?:,[\\s\\S]*)?)?"
    return "^[^,]*," + required + optional + "\\z"


# A well-formed message: station id, the eleven typed tokens, an optional six-hour
# precipitation (possibly empty) and anything after it.
LINE_SHAPE = _line_shape()


def message_line(value: Column | str = "msg_value") -> Column:
    """The message value bytes as UTF-8 text; NULL stays NULL, empty stays empty."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def tokens(line: Column | str = "line") -> Column:
    """Split at every comma, keeping empty tokens, trailing ones included."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def token(toks: Column, i: int) -> Column:
    """Token ``i`` (0-based), NULL when the line is shorter."""
    return F.get(toks, i)


def well_formed(line: Column | str = "line") -> Column:
    """Whether a message line has the expected token shapes (one regex search)."""
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(LINE_SHAPE)


def reading_fields(toks: Column) -> dict[str, Column]:
    """The typed reading fields of a token array.

    Values are exact for a well-formed line (the casts accept surrounding blanks);
    an integer that does not fit 32 bits gives NULL.
    """
    fields: dict[str, Column] = {"wsid": token(toks, 0)}
    for name, i in INT_TOKENS.items():
        fields[name] = token(toks, i).try_cast("int")
    for name, i in NUMBER_TOKENS.items():
        fields[name] = token(toks, i).try_cast("double")
    fields["sky_condition_text"] = token(toks, 11)
    six = token(toks, 12)
    fields["six_hour_precip"] = F.when(six.isNull() | (six == ""), F.lit(0.0)) \
        .otherwise(six.try_cast("double"))
    return fields


def reject_reason(line: Column, toks: Column, fields: dict[str, Column]) -> Column:
    """NULL for a valid message, else 'too_few_fields' or 'bad_number'."""
    typed = [fields[n] for n in INT_TOKENS] + [fields[n] for n in NUMBER_TOKENS] + \
        [fields["six_hour_precip"]]
    all_typed = F.lit(True)
    for c in typed:
        all_typed = all_typed & c.isNotNull()
    precip = fields["one_hour_precip"]
    precip_ok = ~F.isnan(precip) & (F.abs(precip) < PRECIP_LIMIT)
    return (F.when(line.isNull() | (F.size(toks) < MIN_TOKENS), F.lit("too_few_fields"))
            .when(~(well_formed(line) & all_typed & precip_ok), F.lit("bad_number")))
