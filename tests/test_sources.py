"""Sources: Kafka-shaped records, scans through another format, text logs."""

from __future__ import annotations

import datetime as dt

from compare import data_dir
from tessera.plans import battles as b
from tessera.plans import weather as w
from tessera.sources.feed import from_kafka, subscribe, subscription
from tessera.sources.text_logs import read_log_lines

KAFKA = ("key binary, value binary, topic string, partition int, offset long, "
         "timestamp timestamp, timestampType int")


def test_kafka_records_become_feed_messages(spark):
    # Made-up records shaped like Spark's Kafka source output.
    t = dt.datetime(2026, 3, 1, 12, 0)
    rows = [(b"st:1", b"st:1,2026,3,1,11,5.0,1.0,1000.0,10,2.0,3,0.5,1.0", "wx.isd.hourly", 0,
             7, t, 0),
            (None, None, "wx.isd.backfill", 1, 8, t, 0),
            (None, b"x", "other", 0, 9, t, 0)]
    messages = subscribe(from_kafka(spark.createDataFrame(rows, KAFKA)))
    assert messages.columns == ["topic", "partition_id", "msg_offset", "msg_ts", "msg_key",
                                "msg_value"]
    assert messages.count() == 2
    readings = w.parse_messages(w.message_values(messages)).collect()
    assert [(r["wsid"], r["hour"], r["one_hour_precip"]) for r in readings] == [("st:1", 11, 0.5)]


def test_subscription_list():
    assert subscription(" a, b ,,a ,c") == ["a", "b", "c"]
    assert subscription(["b", " b", ""]) == ["b"]


def test_table_scan_through_another_format(spark, data_root, tmp_path):
    folder = data_dir("odd")
    path = str(tmp_path / "battles.orc")
    b.battles_table_scan(spark, folder).write.orc(path)
    via_orc = b.battles_table_scan(spark, "", fmt="orc", options={"path": path})
    stored = b.battles_table_scan(spark, folder)
    assert via_orc.columns == stored.columns
    assert via_orc.exceptAll(stored).count() == 0 and stored.exceptAll(via_orc).count() == 0


def test_text_lines_keep_inner_carriage_returns(spark, tmp_path):
    # Made-up text with a carriage return inside a line and one before a line feed.
    path = tmp_path / "a.log"
    path.write_bytes("one\r\ntwo\rthree\n\nfour é\n".encode("utf-8"))
    lines = [r["line"] for r in read_log_lines(spark, str(tmp_path)).collect()]
    assert sorted(lines) == sorted(["one", "two\rthree", "", "four é"])
