"""Log parsing, end-to-end jobs and publishing queries against reference SQL."""

import os

import pytest

from eventide.plans import catalog

from .oracle import assert_same_rows, duck, reference_sql

QUERIES = [
    "quarantine_lines",
    "log_validation_summary",
    "collector_lateness",
    "parse_lines",
    "valid_prefix",
    "tumbling_bursts_job",
    "sliding_bursts_job",
    "late_bursts_job",
    "backfill_tumbling_bursts",
    "backfill_sliding_bursts",
    "report_lines",
    "publish_reconcile",
]


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    merged = catalog.burst_upsert_job(spark, path)
    expected = duck(path, reference_sql("burst_upsert_job"))
    assert_same_rows(merged.drop("written_at").toPandas(), expected)
    assert merged.where("written_at IS NULL").count() == 0


@pytest.mark.slow
def test_strict_parse_fails_on_shared_data(spark, data_root):
    with pytest.raises(Exception, match="invalid log line"):
        catalog.strict_parse(spark, os.path.join(data_root, "sf0.01")).count()
