"""eventide: event-time analytics on interaction logs, built on Spark.

The library turns raw interaction logs into typed tables or streams, counts
events per key in tumbling and sliding event-time windows, reports bursts
above a threshold, and handles out-of-order arrival with watermarks, allowed
lateness and corrected counts.  Every operator is a DataFrame-to-DataFrame
function, so Catalyst plans the work and the same code runs on a laptop or a
large cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
