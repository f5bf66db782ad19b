"""Streams over several micro-batches give the batch results, also across restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from compare import data_dir
from tessera.plans import access_logs as al
from tessera.plans import weather as w
from tessera.schemas import ACCESS_LINES, HOUR_KEY, MESSAGE_ORDER, MESSAGES
from tessera.sinks.tables import read_batches
from tessera.sources.feed import read_messages, stream_messages
from tessera.streaming import logs as sl
from tessera.streaming import weather as sw
from tessera.streaming.updates import compact_updates

FILES = 4


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory, data_root):
    """The odd feed in feed order as FILES Parquet files."""
    folder = str(tmp_path_factory.mktemp("staged"))
    messages = read_messages(spark, data_dir("odd"))
    messages.repartitionByRange(FILES, *MESSAGE_ORDER).write.parquet(folder + "/all")
    return sorted(glob.glob(folder + "/all/part-*.parquet"))


def land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


def test_ingest_over_batches_equals_batch(spark, staged, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(staged, landing)
    stream = stream_messages(spark, landing, files_per_batch=1)
    sw.start_ingest(stream, out, str(tmp_path / "cp"), available_now=True,
                    preview_rows=0).awaitTermination()
    folder = data_dir("odd")
    assert len(os.listdir(out + "/daily")) >= FILES
    assert same(sw.raw_readings(spark, out), w.weather_latest_reading(spark, folder))
    assert same(sw.daily_totals(spark, out), w.weather_daily_precip(spark, folder))
    assert same(sw.rejects(spark, out),
                w.reject_messages(w.weather_message_values(spark, folder)))


def test_only_rejects_keep_their_line_while_a_batch_is_held(spark):
    # made-up messages
    lines = ["a,2024,1,1,0,1.0,1.0,1000.0,90,1.0,2,0.5,0.0", "a,2024,1,1"]
    batch = spark.createDataFrame([("t", 0, i, None, None, line.encode()) for i, line in enumerate(lines)], MESSAGES)
    held = sw.checked_messages(batch).orderBy("msg_offset").collect()
    assert [(row.line, row.reason) for row in held] == [(None, None), ("a,2024,1,1", "too_few_fields")]


def test_restart_after_uncommitted_batch_counts_once(spark, staged, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for part in (staged[:2], staged[2:]):
        land(part, landing)
        stream = stream_messages(spark, landing, files_per_batch=1)
        sw.start_ingest(stream, out, cp, available_now=True, preview_rows=0).awaitTermination()
        commits = sorted((f for f in os.listdir(cp + "/commits") if f.isdigit()), key=int)
        if part is not staged[2:]:
            # Output of the last batch is written but its commit is gone, as after a crash.
            for name in (commits[-1], f".{commits[-1]}.crc"):
                if os.path.exists(os.path.join(cp, "commits", name)):
                    os.remove(os.path.join(cp, "commits", name))
    folder = data_dir("odd")
    assert same(sw.daily_totals(spark, out), w.weather_daily_precip(spark, folder))
    assert same(sw.raw_readings(spark, out), w.weather_latest_reading(spark, folder))


def test_stateful_streams_over_batches_equal_batch(spark, staged, tmp_path):
    landing = str(tmp_path / "landing")
    land(staged, landing)
    folder = data_dir("odd")
    out1, out2 = str(tmp_path / "daily"), str(tmp_path / "latest")
    sw.start_daily_precip(stream_messages(spark, landing, files_per_batch=1), out1,
                          out1 + "/_cp", available_now=True).awaitTermination()
    assert same(sw.daily_precip_state(spark, out1), w.weather_daily_precip(spark, folder))
    sw.start_latest_reading(stream_messages(spark, landing, files_per_batch=1), out2,
                            out2 + "/_cp", available_now=True).awaitTermination()
    assert same(sw.latest_reading_state(spark, out2), w.weather_latest_reading(spark, folder))
    out3 = str(tmp_path / "parsed")
    sw.start_parse(stream_messages(spark, landing, files_per_batch=1), out3 + "/t",
                   out3 + "/_cp", available_now=True).awaitTermination()
    assert same(sw.parsed_table(spark, out3 + "/t"), w.weather_parse(spark, folder))


def test_log_counts_over_batches_equal_batch(spark, tmp_path):
    folder = data_dir("odd")
    landing = str(tmp_path / "lines")
    al.access_lines(spark, folder).repartition(5).write.parquet(landing)
    lines = spark.readStream.schema(ACCESS_LINES).option("maxFilesPerTrigger", 1) \
        .parquet(landing)
    out = str(tmp_path / "out")
    query = sl.start_class_counts(lines, al.status_catalog(spark, folder), out, out + "/_cp",
                                  available_now=True)
    query.awaitTermination()
    assert sl.current_class_counts(spark, out).collect() == \
        al.log_status_class_counts(spark, folder).collect()
    seen = sum(p["observedMetrics"]["log_lines"]["lines"] for p in query.recentProgress
               if p.get("observedMetrics", {}).get("log_lines"))
    assert seen == al.access_lines(spark, folder).count()


def test_log_counts_of_a_table_in_several_files(spark, tmp_path):
    lines, folder = al.access_lines(spark, data_dir("odd")), str(tmp_path)
    lines.repartition(3).write.parquet(f"{folder}/access_lines.parquet")
    shutil.copy(data_dir("odd") + "/status_catalog.parquet", folder)
    assert same(sl.log_stream_status_class_counts(spark, folder), al.log_status_class_counts(spark, data_dir("odd")))


def test_snapshot_of_an_ingest(spark, staged, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(staged, landing)
    sw.start_ingest(stream_messages(spark, landing), out, str(tmp_path / "cp"),
                    available_now=True, preview_rows=0).awaitTermination()
    target = str(tmp_path / "snap")
    sw.snapshot(spark, out, target)
    folder = data_dir("odd")
    assert same(w.read_layout(spark, target + "/raw_readings"),
                w.weather_latest_reading(spark, folder))
    assert same(spark.read.parquet(target + "/daily_precip"),
                w.weather_daily_precip(spark, folder))


def test_preview_shows_at_most_ten_rows_per_batch(spark, staged, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(staged, landing)
    sw.start_preview(stream_messages(spark, landing, files_per_batch=1), out,
                     str(tmp_path / "cp"), available_now=True).awaitTermination()
    log = sw.preview_log(spark, out).collect()
    assert len(log) >= FILES
    assert all(r["shown"] == min(10, r["readings"]) for r in log)
    assert sum(r["readings"] for r in log) == w.weather_parse(spark, data_dir("odd")).count()


def test_ingest_reports_message_counts(spark, staged, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(staged, landing)
    query = sw.start_ingest(stream_messages(spark, landing, files_per_batch=1), out,
                            str(tmp_path / "cp"), available_now=True, preview_rows=0)
    query.awaitTermination()
    seen = sum(p["observedMetrics"]["feed"]["messages"] for p in query.recentProgress
               if p.get("observedMetrics", {}).get("feed"))
    assert seen == read_messages(spark, data_dir("odd")).count()


def test_stateful_daily_totals_survive_a_restart(spark, staged, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    cp = out + "/_cp"
    for part in (staged[:2], staged[2:]):
        land(part, landing)
        sw.start_daily_precip(stream_messages(spark, landing, files_per_batch=1), out, cp,
                              available_now=True).awaitTermination()
        if part is not staged[2:]:
            # The last batch's updates are written but its commit is gone, as after a crash.
            last = max((f for f in os.listdir(cp + "/commits") if f.isdigit()), key=int)
            for name in (last, f".{last}.crc"):
                if os.path.exists(os.path.join(cp, "commits", name)):
                    os.remove(os.path.join(cp, "commits", name))
    assert same(sw.daily_precip_state(spark, out), w.weather_daily_precip(spark, data_dir("odd")))


def test_log_lines_stream_from_text_files(spark, tmp_path):
    from tessera.sources.text_logs import stream_log_lines

    folder = data_dir("odd")
    text = str(tmp_path / "text")
    al.access_lines(spark, folder).select("line").repartition(3).write.option(
        "lineSep", "\n").text(text)
    out = str(tmp_path / "out")
    sl.start_class_counts(stream_log_lines(spark, text, files_per_batch=1),
                          al.status_catalog(spark, folder), out, out + "/_cp",
                          available_now=True).awaitTermination()
    assert sl.current_class_counts(spark, out).collect() == \
        al.log_status_class_counts(spark, folder).collect()


@pytest.mark.parametrize("start", [
    lambda stream, out, cp: sw.start_ingest(stream, out, cp, available_now=True, preview_rows=0),
    lambda stream, out, cp: sw.start_daily_precip(stream, out, cp, available_now=True),
])
def test_another_checkpoint_over_existing_output_is_refused(spark, staged, tmp_path, start):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(staged[:1], landing)
    start(stream_messages(spark, landing), out, str(tmp_path / "first")).awaitTermination()
    before = {path: os.path.getmtime(path) for path in glob.glob(out + "/**", recursive=True)}
    with pytest.raises(Exception, match="another checkpoint"):
        start(stream_messages(spark, landing), out, str(tmp_path / "second")).awaitTermination()
    assert before == {path: os.path.getmtime(path) for path in glob.glob(out + "/**", recursive=True)}


def test_compaction_changes_no_result(spark, staged, tmp_path):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")

    def ingest(files):
        land(files, landing)
        sw.start_ingest(stream_messages(spark, landing, files_per_batch=1), out, cp, available_now=True,
                        preview_rows=0).awaitTermination()

    def tables():
        return [sorted(map(repr, read(spark, out).collect()))
                for read in (sw.raw_readings, sw.daily_totals, sw.rejects)]

    ingest(staged[:1])
    assert sw.compact(spark, out) is None      # the only batch may still be running
    ingest(staged[1:3])
    before = tables()
    assert sw.compact(spark, out) == 1
    assert tables() == before
    for table in ("readings", "daily", "rejects"):
        shutil.rmtree(f"{out}/{table}/batch_id=0")      # folded, so no longer read
    assert tables() == before
    assert sw.compact(spark, out) == 1
    # A base that was cut short is not listed, so it is not read.
    shutil.copytree(glob.glob(out + "/base-*")[0] + "/daily", out + "/base-unfinished/daily")
    ingest(staged[3:])
    assert sw.compact(spark, out) == 2
    folder = data_dir("odd")
    assert same(sw.raw_readings(spark, out), w.weather_latest_reading(spark, folder))
    assert same(sw.daily_totals(spark, out), w.weather_daily_precip(spark, folder))
    assert same(sw.rejects(spark, out), w.reject_messages(w.weather_message_values(spark, folder)))


def test_the_job_compacts_its_own_output(spark, tmp_path):
    """However many batches there were, a read opens the base and a few later ones."""
    landing, out, batches = str(tmp_path / "landing"), str(tmp_path / "out"), 13
    read_messages(spark, data_dir("odd")).repartition(batches).write.parquet(landing)
    sw.start_ingest(stream_messages(spark, landing, files_per_batch=1), out, out + "/_cp", available_now=True,
                    preview_rows=0, compact_every=4).awaitTermination()
    for table in ("readings", "daily", "rejects"):
        folders = {os.path.dirname(f) for f in read_batches(spark, out, table).inputFiles()}
        assert 1 < len(folders) <= 5 < len(glob.glob(f"{out}/{table}/batch_id=*")) == batches
    assert same(sw.raw_readings(spark, out), w.weather_latest_reading(spark, data_dir("odd")))
    assert same(sw.daily_totals(spark, out), w.weather_daily_precip(spark, data_dir("odd")))


def test_compaction_of_stream_state_changes_no_result(spark, staged, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(staged, landing)
    sw.start_latest_reading(stream_messages(spark, landing, files_per_batch=1), out, out + "/_cp",
                            available_now=True).awaitTermination()
    assert compact_updates(spark, out, HOUR_KEY) is not None
    assert same(sw.latest_reading_state(spark, out), w.weather_latest_reading(spark, data_dir("odd")))


def test_stop_between_two_table_writes(spark, staged, tmp_path, monkeypatch):
    landing, out, cp = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    land(staged, landing)
    write = sw.write_batch

    def failing(df, base, batch_id):
        if batch_id == 1 and base.endswith("/daily"):
            raise OSError("stopped here")
        write(df, base, batch_id)

    def start():
        return sw.start_ingest(stream_messages(spark, landing, files_per_batch=1), out, cp, interval="0 seconds",
                               preview_rows=0)

    monkeypatch.setattr(sw, "write_batch", failing)
    with pytest.raises(Exception, match="stopped here"):
        sw.run_until_caught_up(start())
    monkeypatch.setattr(sw, "write_batch", write)
    sw.run_until_caught_up(start())
    folder = data_dir("odd")
    assert same(sw.raw_readings(spark, out), w.weather_latest_reading(spark, folder))
    assert same(sw.daily_totals(spark, out), w.weather_daily_precip(spark, folder))
