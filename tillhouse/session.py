"""SparkSession setup with defaults tuned for these jobs.

Results never depend on these settings: every job returns the same rows in any session, regardless of its
time zone or ANSI mode.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # The standing receipt is a hot join key; splitting its skewed partition is worth the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lines are mostly joined to much smaller tables, so a shuffled hash join avoids sorting the lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce small cached results, which would otherwise need one task per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression takes longer than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
