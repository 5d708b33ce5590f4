"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from failcast.session import ensure_checkpoint_dir


def saved(frame: DataFrame) -> DataFrame:
    """Compute the table once and keep it in the session's shared checkpoint folder."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
