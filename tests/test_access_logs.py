"""Access-log jobs on hand-built lines: format variations, catalog quirks, invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir, write_tables
from tessera.plans import access_logs as al
from tessera.schemas import ACCESS_LINES

CATALOG = "status string"
CODES = ["100", "101", "103"] + [str(c) for c in range(200, 207)] + \
    [str(c) for c in range(300, 309)] + [str(c) for c in range(400, 418)] + \
    [str(c) for c in range(500, 506)] + ["511", "200", "404"]

# A made-up log line; the tests below vary or corrupt it on purpose.
BASE = '192.0.2.1 - ann [01/Jan/2024:00:00:07 +0000] "GET / HTTP/1.1" 200 512 "-" "probe/1.0"'


def tables(spark, tmp_path, lines, codes=CODES):
    rows = [("/logs/a.log", i + 1, line) for i, line in enumerate(lines)]
    return write_tables(spark, tmp_path, access_lines=(rows, ACCESS_LINES),
                        status_catalog=([(c,) for c in codes], CATALOG))


def counts(spark, folder):
    return {r["status_class"]: r["requests"]
            for r in al.log_status_class_counts(spark, folder).collect()}


def test_base_line_parses_into_nine_fields(spark, tmp_path):
    folder = tables(spark, tmp_path, [BASE])
    row = al.log_parse(spark, folder).collect()[0].asDict()
    assert row == {"log_file": "/logs/a.log", "line_no": 1, "ip": "192.0.2.1", "client": "-",
                   "user_name": "ann", "date_time": "[01/Jan/2024:00:00:07 +0000]",
                   "request": "GET / HTTP/1.1", "status": "200", "bytes": "512",
                   "referer": "-", "agent": "probe/1.0"}


@pytest.mark.parametrize("line,cls", [
    (BASE, "success"),
    (BASE.replace(" 512 ", " - "), "success"),
    (BASE.replace("192.0.2.1", "gw.example.org"), "success"),
    (BASE.replace("192.0.2.1", "2001:db8::1"), "success"),
    ("<13>Jan  1 00:00:07 edge " + BASE, "success"),
    (BASE + ' "extra"', "success"),
    (BASE + "\r", "success"),
    (BASE.replace(" 200 ", " 404 "), "client_error"),
    (BASE.replace(" 200 ", " 101 "), "info"),
])
def test_counted_lines(spark, tmp_path, line, cls):
    c = counts(spark, tables(spark, tmp_path, [line]))
    assert c[cls] == 1 and sum(c.values()) == 1


@pytest.mark.parametrize("line", [
    "", BASE.split(' "-"')[0], BASE.replace(" 200 ", " 102 "), BASE.replace(" 200 ", " 418 "),
    BASE.replace(" 200 ", " 999 "), BASE.replace(" 200 ", " 099 "), BASE[:40],
])
def test_not_counted_lines(spark, tmp_path, line):
    assert sum(counts(spark, tables(spark, tmp_path, [line])).values()) == 0


def test_host_name_leaves_ip_null(spark, tmp_path):
    folder = tables(spark, tmp_path, [BASE.replace("192.0.2.1", "gw.example.org")])
    row = al.log_parse(spark, folder).collect()[0]
    assert row["ip"] is None and row["client"] == "-" and row["user_name"] == "ann"


def test_nul_characters_take_the_exact_path(spark, tmp_path):
    # Made-up line with NUL characters inside the request, to exercise the slow path.
    line = BASE.replace("GET / HTTP/1.1", "GET /\u0000x\u0000 HTTP/1.1")
    row = al.log_parse(spark, tables(spark, tmp_path, [line, "\u0000junk"])).collect()
    assert len(row) == 1 and row[0]["request"] == "GET /\u0000x\u0000 HTTP/1.1"


def test_empty_log_gives_five_zeros(spark, tmp_path):
    folder = write_tables(spark, tmp_path, access_lines=([], ACCESS_LINES),
                          status_catalog=([(c,) for c in CODES], CATALOG))
    rows = al.log_status_class_counts(spark, folder).collect()
    assert [(r[0], r[1]) for r in rows] == [
        ("info", 0), ("success", 0), ("redirect", 0), ("client_error", 0), ("server_error", 0)]
    report = al.status_report(spark.read.parquet(f"{folder}/access_lines.parquet"),
                              spark.read.parquet(f"{folder}/status_catalog.parquet"), show=False)
    assert [r["report_line"] for r in report.orderBy("position").collect()] == [
        "HttpStatusInfo : 0", "HttpStatusSuccess : 0", "HttpStatusRedirect : 0",
        "HttpStatusClientError : 0", "HttpStatusServerError : 0"]


def test_catalog_code_listed_twice_counts_once(spark, tmp_path):
    folder = tables(spark, tmp_path, [BASE, BASE], codes=["200", "200", "200"])
    assert counts(spark, folder)["success"] == 2
    assert al.log_catalog_join(spark, folder).count() == 2


def test_outcomes_account_for_every_row(spark, data_root):
    folder = data_dir("odd")
    outcomes = {r["outcome"]: r["lines"] for r in al.log_line_outcome_counts(spark, folder).collect()}
    total = spark.read.parquet(f"{folder}/access_lines.parquet").count()
    assert sum(outcomes.values()) == total
    assert outcomes["unlisted"] == al.log_unlisted_status(spark, folder).count()
    assert outcomes["no_match"] == al.rejected_lines(al.access_lines(spark, folder)).count()
    assert al.log_valid_lines(spark, folder).count() + outcomes["no_match"] == total
    by_file = al.log_status_class_by_file(spark, folder).agg(
        *[F.sum(c).alias(c) for c in outcomes]).collect()[0].asDict()
    assert by_file == outcomes


def test_daily_counts_use_the_offset(spark, tmp_path):
    late = BASE.replace("[01/Jan/2024:00:00:07 +0000]", "[01/Jan/2024:23:30:00 -0100]")
    early = BASE.replace("[01/Jan/2024:00:00:07 +0000]", "[01/Jan/2024:00:30:00 +0100]")
    bad = BASE.replace("[01/Jan/2024:00:00:07 +0000]", "[31/Feb/2024:00:30:00 +0000]")
    lower = BASE.replace("Jan", "jan")
    rows = al.log_daily_status_class_counts(spark, tables(spark, tmp_path,
                                                          [late, early, bad, lower])).collect()
    got = {(str(r["day"]), r["status_class"]): r["requests"] for r in rows}
    assert got == {("2024-01-02", "success"): 1, ("2023-12-31", "success"): 1,
                   ("None", "success"): 2}


def test_bytes_by_class(spark, tmp_path):
    lines = [BASE, BASE.replace(" 512 ", " - "), BASE.replace(" 512 ", " 12a ")]
    row = al.log_bytes_by_status_class(spark, tables(spark, tmp_path, lines)).where(
        "status_class = 'success'").collect()[0]
    assert (row["requests"], row["bytes_total"], row["no_size"]) == (3, 512, 2)


def test_distinct_ips_approx_within_five_percent(spark, data_root):
    folder = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in al.log_distinct_ips_approx(spark, folder).collect()}
    exact = {r[0]: r[1] for r in al.catalog_join(al.access_lines(spark, folder),
                                                 al.status_catalog(spark, folder))
             .join(al.log_parse(spark, folder).select("log_file", "line_no", "ip"),
                   ["log_file", "line_no"])
             .groupBy("status_class").agg(F.countDistinct("ip")).collect()}
    for cls, value in approx.items():
        want = exact.get(cls, 0)
        assert abs(value - want) <= 0.05 * want, (cls, value, want)


def test_top_ips_rank_ties_by_address(spark, tmp_path):
    lines = [BASE.replace("192.0.2.1", ip) for ip in
             ["10.0.0.2", "10.0.0.1", "10.0.0.2", "10.0.0.1", "10.0.0.3"]]
    rows = al.log_top_ips(spark, tables(spark, tmp_path, lines), n=2).collect()
    assert [tuple(r) for r in rows] == [(1, "10.0.0.1", 2), (2, "10.0.0.2", 2)]


def test_results_do_not_depend_on_partitioning(spark, tmp_path, data_root):
    folder = data_dir("sf0.01")
    lines = al.access_lines(spark, folder)
    catalog = al.status_catalog(spark, folder)
    one = al.class_counts(lines.coalesce(1), catalog).collect()
    many = al.class_counts(lines.repartition(17), catalog).collect()
    assert one == many


def test_strict_counting_fails_on_a_classless_status(spark, tmp_path):
    folder = tables(spark, tmp_path, [BASE, BASE.replace(" 200 ", " 999 ")])
    lines, catalog = al.access_lines(spark, folder), al.status_catalog(spark, folder)
    assert sum(r["requests"] for r in al.class_counts(lines, catalog).collect()) == 1
    with pytest.raises(Exception, match="status without a class: 999"):
        al.class_counts(lines, catalog, strict=True).collect()


def test_sizes_of_any_length(spark, tmp_path):
    size = lambda digits, status="200": BASE.replace(" 200 512 ", f" {status} {digits} ")
    folder = tables(spark, tmp_path, [size("1" * 45), size("7"), size("-"), size("5" * 20, "404"),
                                      size("0" * 40 + "9", "301"), size("1", "301")])
    found = {r["status_class"]: tuple(r)[1:] for r in al.log_bytes_by_status_class(spark, folder).collect()}
    assert found == {"info": (0, 0, 0), "success": (3, None, 1), "redirect": (2, 10, 0),
                     "client_error": (1, None, 0), "server_error": (0, 0, 0)}


def test_requests_per_code_request_and_client(spark, tmp_path):
    miss = BASE.replace(" 200 ", " 404 ")
    folder = tables(spark, tmp_path, [BASE, miss, BASE.replace("GET / ", "GET /a "), BASE, "no log line"])
    codes = {r["status"]: r["requests"] for r in al.log_status_code_counts(spark, folder).collect()}
    assert (codes["200"], codes["404"]) == (3, 1)
    top = [tuple(r) for r in al.log_top_requests(spark, folder).collect()]
    assert [(r[-2], r[-1]) for r in top] == [("GET / HTTP/1.1", 3), ("GET /a HTTP/1.1", 1)]
