"""A SparkSession configured for the link-graph jobs.

On a cluster, ``spark-submit`` settings win; these are the defaults the jobs
are designed around: adaptive execution (runtime broadcast choice, partition
coalescing and skew-join splitting) and a UTC session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "pagegraph", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
