"""Scratch directories accessible to all executors."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

from adoptgauge.errors import InvalidSettingError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint directory.

    The checkpoint directory must be configured, except in local mode, which falls back to a temporary directory.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise InvalidSettingError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.mkdtemp(prefix="adoptgauge-")
    return f"{base_dir.rstrip('/')}/{prefix}_{uuid.uuid4().hex[:12]}"
