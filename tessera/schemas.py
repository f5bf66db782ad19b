"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw access-log lines as stored in the log table.
ACCESS_LINES = _struct([("log_file", S), ("line_no", L), ("line", S)])

# Fields of one combined-log-format line, in capture-group order.
LOG_FIELDS = ("ip", "client", "user_name", "date_time", "request", "status", "bytes",
              "referer", "agent")

# The battle table: 25 columns in table order.
BATTLES = _struct([
    ("name", S), ("year", I), ("battle_number", L), ("attacker_king", S), ("defender_king", S),
    ("attacker_1", S), ("attacker_2", S), ("attacker_3", S), ("attacker_4", S),
    ("defender_1", S), ("defender_2", S), ("defender_3", S), ("defender_4", S),
    ("attacker_outcome", S), ("battle_type", S), ("major_death", I), ("major_capture", I),
    ("attacker_size", I), ("defender_size", I), ("attacker_commander", S),
    ("defender_commander", S), ("summer", I), ("location", S), ("region", S), ("note", S),
])

# The four typed columns of the battle record model.
BATTLE_RECORD = _struct([("battle_number", L), ("year", I), ("attacker_king", S),
                         ("defender_king", S)])

# Messages of the weather feed, with their position in the topic.
MESSAGES = _struct([("topic", S), ("partition_id", I), ("msg_offset", L),
                    ("msg_ts", T.TimestampType()), ("msg_key", T.BinaryType()),
                    ("msg_value", T.BinaryType())])

# Position of a message in the feed; "latest" compares these in this order.
MESSAGE_ORDER = ("msg_ts", "topic", "partition_id", "msg_offset")

# One hourly reading: the raw readings table.
READING = _struct([
    ("wsid", S), ("year", I), ("month", I), ("day", I), ("hour", I),
    ("temperature", D), ("dewpoint", D), ("pressure", D), ("wind_direction", I),
    ("wind_speed", D), ("sky_condition", I), ("sky_condition_text", S),
    ("one_hour_precip", D), ("six_hour_precip", D),
])
READING_COLUMNS = tuple(f.name for f in READING.fields)
HOUR_KEY = ("wsid", "year", "month", "day", "hour")
DAY_KEY = ("wsid", "year", "month", "day")
READING_VALUES = tuple(c for c in READING_COLUMNS if c not in HOUR_KEY)

# Daily precipitation, as the counter table stores it and as the fractional total.
DAILY_COUNTER = _struct([("wsid", S), ("year", I), ("month", I), ("day", I),
                         ("precipitation", L)])
DAILY_PRECIP = _struct([("wsid", S), ("year", I), ("month", I), ("day", I),
                        ("precipitation", D)])

STATIONS = _struct([("id", S), ("name", S), ("country_code", S), ("call_sign", S),
                    ("lat", D), ("long", D), ("elevation", D)])
