"""Idempotent publishing of source snapshots and change events to file-backed topics."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerwake.operators.frames import compute_content_id, union_all
from ledgerwake.plans.capture import build_change_messages, build_snapshot_messages
from ledgerwake.schema import SourceTable
from ledgerwake.sources import topics


def publish_snapshot(
    sources: Mapping[SourceTable, DataFrame],
    snapshot_time: datetime,
    topics_dir: str,
    name: str = "initial",
) -> None:
    """Publish each source row once as of ``snapshot_time``; no-op if ``name`` was already used."""
    message_dfs = (
        build_snapshot_messages(df, table, snapshot_time)
        for table, df in sources.items()
    )
    topics.store(union_all(message_dfs), topics_dir, f"snapshot-{name}")


def publish_changes(
    sources: Mapping[SourceTable, DataFrame], requests_df: DataFrame, topics_dir: str
) -> None:
    """Publish change events for write requests against the source tables."""
    topics.store(
        build_change_messages(sources, requests_df),
        topics_dir,
        f"changes-{compute_content_id(requests_df)}",
    )
