"""SparkSession setup with recommended settings. The jobs also run on any other session."""

import re
import tempfile
from collections.abc import Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COMMON_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot match or player keys rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    local_cores: int | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode with ``local_cores`` or as set by ``spark-submit``."""
    config = dict(_COMMON_CONFIG)
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # A delivery compresses to about five bytes, so Spark's default minimum split of 4 MB
            # would put nearly a million rows on one core while the others sit idle.
            "spark.sql.files.openCostInBytes": str(256 * 1024),
            "spark.ui.showConsoleProgress": "false",
            # Let Python workers import this package regardless of the working directory.
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        }
    config |= extra_config or {}
    return SparkSession.builder.appName("creasebook").config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, used as shared storage by all executors.

    It must be configured on a cluster. Local mode falls back to a temporary directory, without
    modifying the session configuration.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="creasebook-")
