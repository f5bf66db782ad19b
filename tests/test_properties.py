"""Property tests: random log lines and feed messages, checked against plain-Python
brute-force parsers and against the accounting laws the jobs promise."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.access_log import LOG_PATTERN
from tessera.plans import access_logs as al
from tessera.plans import weather as w
from tessera.schemas import ACCESS_LINES, MESSAGES

# Python's ASCII-mode classes equal Java's once line terminators are left out.
# All lines and messages below are generated at random, made up for the tests.
PY_LOG = re.compile(LOG_PATTERN, re.ASCII)
TEXT = st.text(alphabet=st.characters(blacklist_characters="\r\n\x85\u2028\u2029",
                                      blacklist_categories=("Cs",)), max_size=12)
WORD = st.text(alphabet="abcxyz-_/.:0123456789", min_size=1, max_size=8)


@st.composite
def log_lines(draw):
    host = draw(st.one_of(
        st.builds(lambda a, b, c, d: f"{a}.{b}.{c}.{d}", *[st.integers(0, 999)] * 4),
        st.just("gw.example.org"), st.just("2001:db8::1"), WORD))
    status = draw(st.one_of(st.sampled_from(["200", "404", "500", "102", "418", "000", "999",
                                             "099", "301", "100"]),
                            st.text(alphabet="0123456789", min_size=2, max_size=4)))
    parts = [host, draw(WORD), draw(WORD), "[" + draw(TEXT) + "]", '"' + draw(TEXT) + '"',
             status, draw(st.one_of(st.just("-"), WORD)), '"' + draw(TEXT) + '"',
             '"' + draw(TEXT) + '"']
    cut = draw(st.integers(0, 9))
    line = " ".join(parts[: max(cut, 5)] if cut < 9 else parts)
    return draw(TEXT) + line + draw(st.one_of(st.just(""), TEXT))


def py_parse(line: str):
    m = PY_LOG.search(line)
    if not m:
        return None
    groups = list(m.groups())
    groups[0] = groups[0] or None
    return tuple(g if g is not None or i == 0 else "" for i, g in enumerate(groups))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(st.one_of(log_lines(), TEXT), min_size=1, max_size=60))
def test_log_parse_matches_brute_force(spark, tmp_path_factory, lines):
    folder = str(tmp_path_factory.mktemp("logs"))
    rows = [("/l", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, ACCESS_LINES).write.parquet(folder + "/access_lines.parquet")
    spark.createDataFrame([("200",), ("404",), ("500",), ("301",), ("100",), ("200",)],
                          "status string").write.parquet(folder + "/status_catalog.parquet")
    got = {r["line_no"]: tuple(r)[2:] for r in al.log_parse(spark, folder).collect()}
    want = {i: py_parse(line) for i, line in enumerate(lines) if py_parse(line)}
    assert got == want
    outcomes = {r[0]: r[1] for r in al.log_line_outcome_counts(spark, folder).collect()}
    assert sum(outcomes.values()) == len(lines)
    assert outcomes["no_match"] == len(lines) - len(want)


INT = re.compile(r"[ \t]*[+-]?[0-9]+[ \t]*")
NUM = re.compile(r"[ \t]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*")


def py_int(tok):
    if not INT.fullmatch(tok):
        return None
    v = int(tok.strip(" \t"))
    return v if -2**31 <= v < 2**31 else None


def py_num(tok):
    return float(tok.strip(" \t")) if NUM.fullmatch(tok) else None


def py_reading(line):
    """The token rules, written plainly: a reading tuple or None."""
    if line is None:
        return None
    t = line.split(",")
    if len(t) < 12:
        return None
    ints = [py_int(t[i]) for i in (1, 2, 3, 4, 8, 10)]
    nums = [py_num(t[i]) for i in (5, 6, 7, 9, 11)]
    six = 0.0 if len(t) < 13 or t[12] == "" else py_num(t[12])
    if any(v is None for v in ints + nums) or six is None:
        return None
    if math.isnan(nums[4]) or abs(nums[4]) >= 1e14:
        return None
    year, month, day, hour, wind_direction, sky = ints
    temperature, dewpoint, pressure, wind_speed, precip = nums
    return (t[0], year, month, day, hour, temperature, dewpoint, pressure, wind_direction,
            wind_speed, sky, t[11], precip, six)


NUMBERS = st.one_of(
    st.integers(-99999, 99999).map(str), st.floats(allow_nan=True).map(repr),
    st.sampled_from(["NaN", "Infinity", "-Infinity", "1e30", "+-3.0", "n/a", "", " 7", "3.0",
                     "2147483648", "-9999", ".5", "1.", "1e5", "CLEAR", "0x10", "1d"]))


# A made-up well-formed message that the strategy below corrupts at random.
VALID = "604417:93120,2026,3,1,2,9.5,9.3,1007.5,104,7.2,7,0.4,1.0".split(",")


@st.composite
def messages(draw):
    """A well-formed message with a few tokens replaced, dropped or appended."""
    tokens = list(VALID)
    tokens[0] = draw(st.sampled_from(["604417:93120", "st 1", "a-b", ""]))
    for _ in range(draw(st.integers(0, 3))):
        tokens[draw(st.integers(1, 12))] = draw(NUMBERS)
    keep = draw(st.integers(10, 15))
    tokens = tokens[:keep] + [draw(NUMBERS) for _ in range(keep - len(tokens))]
    return ",".join(tokens)


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(messages(), st.none(), TEXT), min_size=1, max_size=60))
def test_feed_parse_matches_brute_force(spark, tmp_path_factory, values):
    import datetime as dt

    folder = str(tmp_path_factory.mktemp("feed"))
    t0 = dt.datetime(2026, 3, 1)
    rows = [("wx.isd.hourly", 0, i, t0, None, None if v is None else v.encode("utf-8"))
            for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(folder + "/weather_messages.parquet")
    got = {r["msg_offset"]: tuple(r)[4:] for r in w.weather_parse(spark, folder).collect()}
    want = {i: py_reading(v) for i, v in enumerate(values) if py_reading(v)}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert all(same_value(a, b) for a, b in zip(got[k], row)), (values[k], got[k], row)
    reasons = w.weather_rejects(spark, folder, out=folder + "/rejects")
    assert reasons.count() + len(got) == len(values)
    assert reasons.where(F.col("reason").isNull()).count() == 0


FIELD_TEXT = st.one_of(
    st.none(), st.just(""), st.just(" "),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té日')), max_size=8))


def csv_field(value) -> str:
    """The quoting rules of the battle CSV files, written plainly."""
    if value is None:
        return ""
    text = str(value)
    if text == "" or any(c in text for c in ',"\r\n') or text != text.strip(" "):
        return '"' + text.replace('"', '""') + '"'
    return text


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(FIELD_TEXT, st.one_of(st.none(), st.integers(-5, 5000)),
                               FIELD_TEXT), min_size=1, max_size=25))
def test_battle_csv_round_trip(spark, tmp_path_factory, rows):
    from tessera.schemas import BATTLES
    from tessera.sources.battles_csv import load_battles_csv

    names = BATTLES.fieldNames()
    table = []
    for number, (name, size, note) in enumerate(rows):
        values = {n: None for n in names}
        values.update(name=name, battle_number=number, attacker_size=size, note=note,
                      region=name)
        table.append(tuple(values[n] for n in names))
    path = str(tmp_path_factory.mktemp("csv") / "battles.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(names))
        for row in table:
            fh.write("\n" + ",".join(csv_field(v) for v in row))
    key = names.index("battle_number")
    got = {r[key]: tuple(r) for r in load_battles_csv(spark, path).collect()}
    assert got == {row[key]: row for row in table}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(kings=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a ", "c"])),
                      min_size=0, max_size=40), n=st.integers(0, 7))
def test_top_n_matches_brute_force(spark, kings, n):
    from collections import Counter

    from tessera.plans.battles import top_kings

    df = spark.createDataFrame([(k,) for k in kings], "attacker_king string")
    got = [tuple(r) for r in top_kings(df, "attacker_king", n).collect()]
    counts = Counter(kings)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert got == [(i + 1, k, c) for i, (k, c) in enumerate(order[:n])]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 2),
                               st.integers(0, 50), st.sampled_from(["t1", "t2"]),
                               st.floats(allow_nan=False, allow_infinity=False)),
                     min_size=1, max_size=40, unique_by=lambda r: (r[2], r[3])))
def test_latest_per_key_matches_brute_force(spark, rows):
    from tessera.operators.latest import latest_per_key

    df = spark.createDataFrame(rows, "k string, h int, pos int, topic string, v double")
    got = {(r["k"], r["h"]): r["v"]
           for r in latest_per_key(df, ["k", "h"], ["pos", "topic"], ["v"]).collect()}
    want = {}
    for k, h, pos, topic, v in sorted(rows, key=lambda r: (r[2], r[3])):
        want[(k, h)] = v
    assert got == want
