"""Physical plans of the batch queries: no Python per row, pruned and filtered scans."""

import contextlib
import io
import os
import re

import pytest

from eventide.plans import catalog

BATCH_QUERIES = [
    "input_view", "tumbling_counts", "sliding_counts", "type_breakdown", "weighted_reduce", "watermark_trace",
    "arrival_lag_histogram", "duplicate_interactions", "deduplicated_tumbling_bursts", "collector_lateness",
    "burst_share_by_user", "watermark_jumps",
    "tumbling_bursts", "sliding_bursts", "delayed_bursts", "dropped_events", "late_final_counts",
    "late_final_bursts", "correction_log", "late_bursts", "window_status_counts", "lateness_profile",
    "lateness_sweep", "first_alerts", "late_sliding_bursts", "sliding_correction_log", "peak_window_per_type",
    "top_burst_windows", "user_bursts", "target_bursts", "burst_episodes", "parse_lines", "valid_prefix",
    "quarantine_lines", "log_validation_summary", "publish_reconcile",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_is_jvm_only_and_scans_are_pruned(spark, data_root, name):
    text = plan_text(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", text):
        # the widest table has five or six columns; no scan reads them all
        # unless the query returns them
        assert schema.count(":") <= 5
    if "interactions.parquet" in text:
        # every window query skips untimed rows in the scan; the duplicate report reads all rows
        assert "IsNotNull(ts_s)" in text or name == "duplicate_interactions"


def test_interaction_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(catalog.tumbling_bursts(spark, os.path.join(data_root, "sf0.001")))
    schemas = set(re.findall(r"ReadSchema: struct<([^>]*)>", text))
    assert schemas <= {"seq:bigint,ts_s:bigint,type:string", "seq:bigint,ts_s:bigint"}
