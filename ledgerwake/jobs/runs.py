"""Job entry points for schedulers and deployments. Each is safe to retry after an interruption."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwake.jobs.history import TRACKED_TABLES, advance_histories, snapshot_name
from ledgerwake.jobs.load import load_new_files
from ledgerwake.jobs.marts import build_marts, build_model, publish_staging, read_marts
from ledgerwake.jobs.quality import require_passed, require_readable, run_key_tests
from ledgerwake.session import run_concurrently
from ledgerwake.sources.landing import LandingZone
from ledgerwake.sources.warehouse import Warehouse
from ledgerwake.streaming.landing import land

QUALITY_GATE_MODES = ("strict", "warn")
STEPS = ("staging", "marts", "tests")


@dataclass(frozen=True)
class ReleaseStep:
    """Result of a release step. ``row_count`` is the rows stored or, for tests, the failures."""

    step: str
    outcome: Literal["ok", "failed", "skipped"]
    row_count: int | None


def refresh(
    warehouse: Warehouse,
    zones: Sequence[LandingZone],
    *,
    full_refresh: bool = False,
    lookback: timedelta | None = None,
    strict_casts: bool = False,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load new landing files, publish staging, update the marts, test them and return the report.

    Tests run on the published tables, and a failure does not roll them back. With ``strict_casts``,
    a value that staging would cast to null fails the run before the marts are updated.
    """
    for zone in zones:
        load_new_files(warehouse, zone)
    raw = warehouse.raw_logs()
    if strict_casts:
        require_readable(warehouse, raw)
    marts = build_marts(warehouse, raw, full_refresh, lookback)
    report_df = run_key_tests(warehouse, marts)
    if raise_on_failure:
        require_passed(report_df)
    return report_df


def run_step(
    warehouse: Warehouse,
    step: str,
    model: str | None = None,
    *,
    raise_on_failure: bool = True,
) -> DataFrame | None:
    """Run a single refresh step against the stored warehouse.

    ``marts`` may be limited to one ``model``. ``tests`` checks the currently published marts and
    returns the report.
    """
    if step not in STEPS or model and step != "marts":
        raise ValueError(f"step must be one of {STEPS}, and only marts takes a model")
    if step == "tests":
        report_df = run_key_tests(warehouse, read_marts(warehouse))
        if raise_on_failure:
            require_passed(report_df)
        return report_df
    if step == "staging":
        publish_staging(warehouse.raw_logs())
    elif model:
        build_model(warehouse, warehouse.raw_logs(), model)
    else:
        build_marts(warehouse, warehouse.raw_logs())
    return None


def release(warehouse: Warehouse, gate: str = "strict") -> list[ReleaseStep]:
    """Rebuild all models from the raw tables, test them, then take snapshots.

    With the ``strict`` quality gate, a failed test skips the snapshots to keep invalid rows out of
    the history tables. With ``warn`` they still run. The marts stay published in both cases.
    """
    if gate not in QUALITY_GATE_MODES:
        raise ValueError(f"gate must be one of {QUALITY_GATE_MODES}, not {gate!r}")
    raw = warehouse.raw_logs()
    marts = build_marts(warehouse, raw, full_refresh=True)
    failure_count, *row_counts = run_concurrently(
        warehouse.spark,
        lambda: run_key_tests(warehouse, marts).agg(F.sum("failures")).first()[0],
        *[df.count for df in marts],
    )
    steps = [
        ReleaseStep(name, "ok", count)
        for name, count in zip(marts.by_name(), row_counts)
    ]
    steps.append(
        ReleaseStep("tests", "failed" if failure_count else "ok", failure_count)
    )
    if failure_count and gate == "strict":
        return steps + [
            ReleaseStep(snapshot_name(t), "skipped", None) for t in TRACKED_TABLES
        ]
    runs = advance_histories(warehouse, raw)
    return steps + [
        ReleaseStep(run.snapshot_name, "ok", run.total_versions) for run in runs
    ]


def catch_up(
    warehouse: Warehouse,
    messages_df: DataFrame,
    other_zones: Sequence[LandingZone] = (),
    *,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Ingest a message stream, rebuild and test the marts, and return the test report.

    Messages are written to the warehouse's internal landing zone while the other zones' backlog is
    loaded concurrently. Reruns do not land or load any data twice.
    """
    internal_zone = LandingZone(warehouse.spark, warehouse.path("landing"))
    run_concurrently(
        warehouse.spark,
        land(messages_df, internal_zone, warehouse.progress("landing")).drain,
        lambda: [load_new_files(warehouse, zone) for zone in other_zones],
    )
    return refresh(
        warehouse, [internal_zone], full_refresh=True, raise_on_failure=raise_on_failure
    )
