"""Named queries over a folder of stored tables.

Each function takes a Spark session and a folder holding
``<table>.parquet`` files and returns the query's DataFrame; nothing is
collected.  The burst settings are the standard ones: 60-second
windows, a threshold of ``cnt > 100``, a zero-delay watermark, and the
allowed lateness named in each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from ..sources import log_lines, sinks
from ..sources.tables import PUBLISHED_COLUMNS, read_activity_lines, read_interactions, read_published_bursts, table_path
from . import bursts, forecast, jobs, network, publish, quality

# Midnight UTC of 14 March 2025, the day that forecasts of the next one are learned from.
FORECAST_FROM = 1_741_910_400


def _interactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_interactions(spark, table_path(folder, "interactions"))


def input_view(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival order, event time, type and a unit weight for every timed row."""
    return bursts.input_view(_interactions(spark, folder))


def tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per type in every clock minute, nothing dropped."""
    return bursts.tumbling_counts(_interactions(spark, folder))


def sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per type in every 60-second window sliding by one second."""
    return bursts.sliding_counts(_interactions(spark, folder), slide=1)


def type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and acting user, a histogram of interaction types."""
    return bursts.type_breakdown(_interactions(spark, folder))


def weighted_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and type, the first arrival's time and the weight sum."""
    return bursts.weighted_reduce(_interactions(spark, folder))


def watermark_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every timed event with the zero-delay watermark in force on arrival."""
    return bursts.watermark_trace(_interactions(spark, folder))


def tumbling_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts above 100 per type under a zero-delay watermark."""
    return bursts.tumbling_bursts(_interactions(spark, folder))


def sliding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding 60 s bursts above 100 per type under a zero-delay watermark."""
    return bursts.sliding_bursts(_interactions(spark, folder), slide=1)


def delayed_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts above 100 with a watermark trailing by 30 seconds."""
    return bursts.tumbling_bursts(_interactions(spark, folder), delay=30)


def dropped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events a zero-lateness minute job leaves out."""
    return bursts.dropped_events(_interactions(spark, folder))


def late_final_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final minute counts per type with 60 seconds of allowed lateness."""
    return bursts.final_counts(_interactions(spark, folder), lateness=60)


def late_final_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts above 100 with 60 seconds of allowed lateness."""
    return bursts.tumbling_bursts(_interactions(spark, folder), lateness=60)


def correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Minute emission log with 30 seconds of lateness, no threshold."""
    return bursts.correction_log(_interactions(spark, folder), lateness=30)


def late_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions above 100 of the 30-second-lateness minute log."""
    return bursts.correction_log(_interactions(spark, folder), lateness=30, threshold=100)


def window_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time, late and dropped events per minute and type, 30 s lateness."""
    return bursts.window_status_counts(_interactions(spark, folder), lateness=30)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per type: events behind the watermark, largest lag, events dropped."""
    return bursts.lateness_profile(_interactions(spark, folder))


def lateness_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Final minute counts under allowed lateness of 0, 30, 60 and 180 s."""
    return bursts.lateness_sweep(_interactions(spark, folder))


def first_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """First emission above 100 per minute and type, 30 s lateness."""
    return bursts.first_alerts(_interactions(spark, folder))


def late_sliding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding bursts above 100 whose counts accept 30 s of lateness."""
    return bursts.sliding_bursts(_interactions(spark, folder), slide=1, lateness=30)


def sliding_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding emission log with 30 s lateness, emissions above 100."""
    return bursts.correction_log(_interactions(spark, folder), slide=1, lateness=30, threshold=100)


def peak_window_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per type, the sliding window with the most events."""
    return bursts.peak_window_per_type(_interactions(spark, folder))


def top_burst_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten minute windows and types with the most events."""
    return bursts.top_windows(_interactions(spark, folder), n=10)


def user_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Acting users with more than 100 interactions in a minute."""
    return bursts.tumbling_counts(_interactions(spark, folder), keys=("user_a",), threshold=100)


def target_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Target users receiving more than 100 interactions in a minute."""
    return bursts.tumbling_counts(_interactions(spark, folder), keys=("user_b",), threshold=100)


def burst_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of overlapping sliding bursts per type, with peak count."""
    return bursts.burst_episodes(_interactions(spark, folder))


# ------------------------------------------------------------ raw log lines


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return log_lines.parse_lines(read_activity_lines(spark, table_path(folder, "activity_lines")))


def parse_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid line as a typed interaction; invalid lines are skipped."""
    return log_lines.typed_lines(_parsed_lines(spark, folder))


def valid_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines before the first invalid line, as a stopping reader sees them."""
    return log_lines.valid_prefix(_parsed_lines(spark, folder))


def strict_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines, or an error naming an invalid line with nothing written or returned."""
    out = work_path(spark, "strict-parse")
    jobs.strict_parse_job(spark, table_path(folder, "activity_lines"), out)
    return spark.read.parquet(out)


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid line with the first rule it breaks."""
    return log_lines.quarantined_lines(_parsed_lines(spark, folder))


def log_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, valid lines and invalid lines per source file."""
    return log_lines.validation_summary(_parsed_lines(spark, folder))


# ------------------------------------------------------------ jobs with sinks


def _burst_job(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    out = jobs.burst_job(spark, table_path(folder, "activity_lines"), work_path(spark, f"{kind}-bursts-job"), kind)
    return spark.read.parquet(out.results)


def tumbling_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to minute bursts: quarantine, results table and text report written."""
    return _burst_job(spark, folder, "tumbling")


def sliding_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to sliding 60 s bursts: quarantine, results table and report written."""
    return _burst_job(spark, folder, "sliding")


def late_bursts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines to minute burst emissions with 30 s lateness, appended to a results table."""
    return _burst_job(spark, folder, "late")


def backfill_tumbling_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Recount minute bursts with nothing dropped and replace the span in a results table."""
    results = work_path(spark, "backfill-tumbling")
    jobs.backfill_job(spark, table_path(folder, "interactions"), results)
    return jobs.read_span_results(spark, results)


def backfill_sliding_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Recount sliding bursts with nothing dropped and replace the span in a results table."""
    results = work_path(spark, "backfill-sliding")
    jobs.backfill_job(spark, table_path(folder, "interactions"), results, sliding=True)
    return jobs.read_span_results(spark, results)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Published burst rows rendered as report lines and written as text."""
    out = work_path(spark, "report")
    jobs.report_job(spark, table_path(folder, "published_bursts"), out)
    return spark.read.option("lineSep", "\n").text(out)


def burst_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Published table after merging recomputed 30 s-lateness bursts by window and type."""
    table = work_path(spark, "published")
    jobs.create_published_table(spark, table_path(folder, "published_bursts"), table)
    jobs.upsert_job(spark, table_path(folder, "interactions"), table)
    return sinks.read_span(spark, table).select(*PUBLISHED_COLUMNS)


def publish_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed bursts against the published table: same, changed, new or missing."""
    recomputed = publish.recomputed_bursts(_interactions(spark, folder))
    published = read_published_bursts(spark, table_path(folder, "published_bursts"))
    return publish.reconcile(published, recomputed)


def arrival_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per type, events by seconds behind the watermark on arrival."""
    return bursts.arrival_lag_histogram(_interactions(spark, folder))


def duplicate_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Interactions stored more than once, with copies and first and last arrival."""
    return quality.duplicate_interactions(_interactions(spark, folder))


def deduplicated_tumbling_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts by plain count, with each repeated interaction also counted once."""
    return quality.deduplicated_tumbling_bursts(_interactions(spark, folder))


def collector_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw log file: lines behind the shared watermark, largest lag, lines dropped."""
    lines = read_activity_lines(spark, table_path(folder, "activity_lines"))
    return quality.collector_lateness(log_lines.parse_lines(lines))


def burst_share_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts per type with the acting users behind them and the busiest one's share."""
    return bursts.burst_share_by_user(_interactions(spark, folder))


def watermark_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Events pushing the watermark ahead by over 30 s, with the events left behind."""
    return bursts.watermark_jumps(_interactions(spark, folder))


def burst_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts above 100 per type against the type's preceding hour."""
    return bursts.burst_lift(_interactions(spark, folder))


def burst_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each minute's count per busy type next to the count expected from the minutes before."""
    return forecast.burst_forecast(_interactions(spark, folder), FORECAST_FROM)


def burst_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Minute bursts above 100 per type with the groups of connected users behind them."""
    return network.burst_conversations(_interactions(spark, folder))


def influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's share of attention, where attention from influential users weighs more."""
    return network.influence_rank(_interactions(spark, folder))


def user_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's neighbours and depth in groups whose members all have many."""
    return network.user_cores(_interactions(spark, folder))


def adoption_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and type: acting users, first-time users and all users so far."""
    return network.adoption_curve(_interactions(spark, folder))


def running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """After every event, its type's first arrival time and running total."""
    return bursts.running_reduce(_interactions(spark, folder))
