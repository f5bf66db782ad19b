"""The log archive, visits and broken links, and per-request counts, on hand-built lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from compare import write_tables
from tessera.plans import access_logs as al
from tessera.schemas import ACCESS_LINES


def line(time="01/Jan/2024:00:00:00 +0000", ip="192.0.2.1 ", request="GET /a?q=1 HTTP/1.1", status=200,
         size="10", referer="-", agent="x"):
    # A made-up request; the tests vary its fields.
    return f'{ip}- ann [{time}] "{request}" {status} {size} "{referer}" "{agent}"'


def tables(spark, tmp_path, lines):
    rows = [("a.log", i, text) for i, text in enumerate(lines)]
    return write_tables(spark, tmp_path, access_lines=(rows + rows[:2], ACCESS_LINES),      # two lines shipped twice
                        status_catalog=([("200",), ("404",), ("500",)], "status string"))


def texts(df):
    """Rows with every value as text, so that timestamps show in UTC."""
    return sorted(tuple(row) for row in df.select([F.col(c).cast("string") for c in df.columns]).collect())


def test_counts_per_request_status_client_and_hour(spark, tmp_path):
    rows = [("a.log", i, text) for i, text in enumerate([
        line(), line(status=404), line("01/Jan/2024:01:00:00 +0000", status=500, request="B"),
        line(status=299, ip="192.0.2.2 ", request="B"), line(request="B", ip=" "), "no request"])]
    folder = write_tables(spark, tmp_path, access_lines=(rows, ACCESS_LINES),
                          status_catalog=([("200",), ("404",), ("500",)], "status string"))
    assert texts(al.log_top_requests(spark, folder, n=1)) == [("1", "B", "3")]
    assert texts(al.log_error_rate_by_ip(spark, folder)) == [
        ("192.0.2.1", "3", "1", "1", str(2 / 3)), ("192.0.2.2", "1", "0", "0", "0.0")]
    assert texts(al.log_status_code_counts(spark, folder)) == [
        ("200", "success", "true", "2"), ("299", "success", "false", "1"), ("404", "client_error", "true", "1"),
        ("500", "server_error", "true", "1")]
    assert texts(al.log_hourly_status_class_counts(spark, folder)) == [
        ("2024-01-01 00:00:00", "client_error", "1"), ("2024-01-01 00:00:00", "success", "2"),
        ("2024-01-01 01:00:00", "server_error", "1")]
    assert {tuple(r) for r in al.log_observed_counters(spark, folder).collect()} == {
        ("info", 0), ("success", 2), ("redirect", 0), ("client_error", 1), ("server_error", 1)}
