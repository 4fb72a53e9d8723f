"""Streaming jobs on small files written by the tests: pauses, restart, exactness."""

import os

import pytest

from eventide.plans import bursts
from eventide.streaming import window_counts
from eventide.streaming.window_counts import WindowCountStream

from .helpers import SCHEMA, events, model_log

LATENESS_INPUT = [10, 20, 60, 30, 89, 40, 90, 50, 61, 55]


def _write_files(spark, folder, rows, per_file, start=0):
    """Write rows (seq, ts, type) as consecutive files in arrival order."""
    for n, i in enumerate(range(0, len(rows), per_file)):
        chunk = [(s, 1, 2, t, k) for s, t, k in rows[i : i + per_file]]
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"chunk-{start + n:04d}"))


def _tuples(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _job(spark, tmp_path, name="out", **settings):
    # A new object each time, as after a restart.
    return WindowCountStream(spark, os.path.join(str(tmp_path / "src"), "*"), str(tmp_path / name), **settings)


def test_ordered_stream_equals_batch(spark, tmp_path):
    rows = [(i + 1, 1000 + i * 7, "RT" if i % 3 else "MT") for i in range(60)]
    _write_files(spark, str(tmp_path / "src"), rows, 20)
    _job(spark, tmp_path).pause()
    expected = bursts.tumbling_counts(events(spark, rows))
    cols = ("window_start", "window_end", "type", "cnt")
    assert _tuples(_job(spark, tmp_path).emissions(), *cols) == _tuples(expected, *cols)


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    rows = [(i + 1, 2000 + i * 5, "RT") for i in range(80)]
    src = str(tmp_path / "src")
    _write_files(spark, src, rows[:40], 20)
    _job(spark, tmp_path).run()
    _write_files(spark, src, rows[40:], 20, start=2)
    _job(spark, tmp_path).run()
    _job(spark, tmp_path).pause()
    expected = bursts.tumbling_counts(events(spark, rows))
    assert _tuples(_job(spark, tmp_path).emissions(), "window_start", "cnt") == _tuples(expected, "window_start", "cnt")


@pytest.mark.parametrize("settings", [{"lateness": 30}, {"slide": 1, "lateness": 30, "delay": 5}, {"slide": 20, "threshold": 1}])
def test_log_is_exact_for_any_batching(spark, tmp_path, settings):
    rows = [(i + 1, t, "RT" if i % 4 else None) for i, t in enumerate(LATENESS_INPUT)]
    cols = ("window_start", "type", "cnt", "firing")
    floor = settings.get("threshold", 0)
    model = {k: v for k, v in settings.items() if k != "threshold"}
    expected = sorted((r for r in model_log(rows, **{"slide": 60, **model}) if r[2] > floor), key=repr)
    for per_file in (3, 10):
        folder = tmp_path / str(per_file)
        _write_files(spark, str(folder / "src"), rows, per_file)
        _job(spark, folder, **settings).pause()
        found = _job(spark, folder, **settings).emissions().collect()
        assert sorted((tuple(r[c] for c in cols) for r in found), key=repr) == expected


def test_live_table_is_changed_in_place(spark, tmp_path):
    rows = [(i + 1, 3000 + 100 * i, "RT") for i in range(30)] + [(31, 5801, "RT"), (32, 5802, None)]
    src, job = str(tmp_path / "src"), _job(spark, tmp_path, lateness=200, live=True)
    _write_files(spark, src, rows[:30], 30)
    job.run()
    first = set(os.listdir(tmp_path / "out" / "live" / "span_hour=0"))
    _write_files(spark, src, rows[30:], 2, start=1)
    job.run()
    live = sorted(((r.window_start, r.type, r.cnt) for r in job.live_counts().collect()), key=repr)
    expected = bursts.final_counts(events(spark, rows), lateness=200)
    assert live == sorted(((r.window_start, r.type, r.cnt) for r in expected.collect()), key=repr)
    assert set(os.listdir(tmp_path / "out" / "live" / "span_hour=0")) == first  # no window of this hour changed


def test_quiet_logs_publish_open_windows_and_go_on(spark, tmp_path):
    src, job = str(tmp_path / "src"), _job(spark, tmp_path)
    _write_files(spark, src, [(1, 10, "RT"), (2, 70, "RT"), (3, 75, "MT")], 3)
    job.pause()
    cols = ("window_start", "type", "cnt", "closed_by_pause")
    before = [(0, "RT", 1, False), (60, "MT", 1, True), (60, "RT", 1, True)]
    assert _tuples(job.emissions(), *cols) == before
    # The next events find the window of second 70 closed, and a second pause changes nothing for them.
    job.pause()
    _write_files(spark, src, [(4, 80, "RT"), (5, 125, "RT"), (6, 119, "RT")], 3, start=1)
    _job(spark, tmp_path).pause()
    assert _tuples(job.emissions(), *cols) == [*before, (120, "RT", 1, True)]


def test_clock_windows_need_no_watermark_per_event(spark, tmp_path, monkeypatch):
    """Each event's own watermark takes dozens of Spark jobs, which a log with many pauses repeats every time."""
    monkeypatch.setattr(window_counts, "WatermarkIndex", None)
    _write_files(spark, str(tmp_path / "src"), [(1, 10, "RT"), (2, 70, "RT"), (3, 15, "RT"), (4, 95, "RT"), (5, 20, "RT")], 5)
    job = _job(spark, tmp_path, lateness=30)
    job.pause()
    assert _tuples(job.emissions(), "window_start", "cnt", "firing") == [(0, 1, "on_time"), (0, 2, "late"), (60, 2, "on_time")]


@pytest.mark.parametrize("slide", [60, 1])
def test_a_micro_batch_is_read_once(spark, tmp_path, slide):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    rows = [(1, 10, "RT", None), (2, None, "RT", None), (3, 70, None, None), (3, 70, None, None), (None, None, None, True)]
    batch = spark.createDataFrame(rows, "seq bigint, ts_s bigint, type string, pause boolean")
    job = _job(spark, tmp_path, slide=slide)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    job.process(batch.mapInPandas(counted, batch.schema), 0)
    assert read.value == len(rows)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
    clock = {r.clock for r in job.state.before(1).collect()} - {None}
    assert clock == {70}


def test_one_question_tells_how_a_micro_batch_goes_on(spark, tmp_path, monkeypatch):
    """Each question costs Spark jobs, which a log with many pauses repeats every time."""
    batch = spark.createDataFrame([(1, 10, "RT", None), (2, 70, "RT", None)], "seq bigint, ts_s bigint, type string, pause boolean")
    asked = []
    first = type(batch).first
    monkeypatch.setattr(type(batch), "first", lambda df: asked.append(df.columns) or first(df))
    _job(spark, tmp_path).process(batch, 0)
    assert len(asked) == 2  # of the open windows and of the batch


def test_audit_accounts_for_every_line(spark, tmp_path):
    # Log lines made up for the test.
    values = ["1 2 10 RT", "bad", "1 2 61 RT", "1 2 5 MT", "1 2 62 ", "1 2 63  x", "1 2 130 RT", "1 2 119 RT"]
    rows = [(i, "a.log", value) for i, value in enumerate(values)]
    for n, part in enumerate((rows[:3], rows[3:])):
        lines = spark.createDataFrame(part, "line_id bigint, file_name string, value string")
        lines.coalesce(1).write.parquet(str(tmp_path / f"src/{n}"))
    job = _job(spark, tmp_path, source_kind="lines", audit=True)
    job.pause()
    found = {r.seq: (r.status, r.window_start, r.type) for r in job.judged_events().collect()}
    assert found == {
        0: ("on_time", 0, "RT"),
        1: ("invalid", None, None),
        2: ("on_time", 60, "RT"),
        3: ("dropped", 0, "MT"),
        4: ("invalid", None, None),
        5: ("on_time", 60, ""),
        6: ("on_time", 120, "RT"),
        7: ("dropped", 60, "RT"),
    }
    assert _tuples(spark.read.parquet(str(tmp_path / "out/dropped")), "seq") == [(3,), (7,)]
    counted = {(60, "RT"): 1, (60, ""): 1, (0, "RT"): 1, (120, "RT"): 1}
    assert {(r.window_start, r.type): r.cnt for r in job.emissions().collect()} == counted


EXTREMES = [-(2**63), -(2**63) + 200, 1_741_910_400_000, 1_741_910_400_000_000, 2**63 - 200, 2**63 - 1]


@pytest.mark.parametrize("slide", [60, 1])
def test_any_64_bit_time_is_counted(spark, tmp_path, slide):
    rows = [(i + 1, t, "RT") for i, t in enumerate(EXTREMES)]
    _write_files(spark, str(tmp_path / "src"), rows, 3)
    _job(spark, tmp_path, slide=slide).pause()
    streamed = {r.window_start: r.cnt for r in _job(spark, tmp_path).emissions().collect()}
    counted = bursts.final_counts(events(spark, rows), slide=slide)
    assert streamed == {r.window_start: r.cnt for r in counted.collect()}
    for time in EXTREMES[1:5]:
        assert streamed[time - time % 60] == 1
    assert bursts.correction_log(events(spark, rows), slide=slide).count() == len(streamed)
