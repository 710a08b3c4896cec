"""Running the daily maintenance: checks, staged snapshots, one publication.

``run_daily`` checks the five inputs, stages the new listener table, rolls
stations up from that written snapshot (which cuts the lineage and means the
listener rollover is computed once for its two consumers), stages the
station table and only then publishes both together. A failure at any step
leaves the published snapshot as it was; the inputs are never overwritten.

``resume_daily`` finishes an attempt that was stopped part way. It reuses a
table only if that attempt passed its checks on the same inputs and weights,
which a marker in the attempt's folder says. ``backfill`` runs several dates in
order.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spinrate.operators.keyed import require_unique_all
from spinrate.operators.scoring import DEFAULT_WEIGHTS, EvidenceWeights
from spinrate.plans.maintenance import (
    StateTables,
    rolled_and_scored_listeners,
    rollover_listeners,
    rollover_stations,
    score_listeners,
    score_stations,
    stations_after,
)
from spinrate.schema import LISTENER_KEY, STATION_KEY, TABLE_SCHEMAS, check_schema
from spinrate.sources.jdbc import publish_jdbc, read_jdbc
from spinrate.sources.snapshots import SnapshotStore

LISTENERS = "listener_state"
STATIONS = "station_track_state"
TABLES = (LISTENERS, STATIONS)
CHECKED = "_checked"


@dataclass(frozen=True)
class RunResult:
    as_of: date
    run_id: str
    listeners: DataFrame
    stations: DataFrame
    failed_steps: tuple = ()
    errors: dict[str, str] = field(default_factory=dict)


def check_schemas(tables: StateTables) -> None:
    """Schema checks for all five inputs; reads no rows."""
    for name in ("listener_state", "station_track_state", "listen_counts", "track_totals", "track_listener_totals"):
        check_schema(getattr(tables, name), TABLE_SCHEMAS[name], name)


def check_keys(tables: StateTables) -> None:
    """Key uniqueness of both state tables, in one job."""
    require_unique_all([(tables.listener_state, LISTENER_KEY, LISTENERS),
                        (tables.station_track_state, STATION_KEY, STATIONS)])


def check_inputs(tables: StateTables, keys: bool = True) -> None:
    """Schema checks for all five inputs and key uniqueness of both state tables."""
    check_schemas(tables)
    if keys:
        check_keys(tables)


def run_inputs(store: SnapshotStore, tables: StateTables, weights: EvidenceWeights) -> str:
    """A hash of what a run depends on: the weights, and each input's plan and files with their sizes and times."""
    seen = [repr(weights)]
    for name in ("listener_state", "station_track_state", "listen_counts", "track_totals", "track_listener_totals"):
        table = getattr(tables, name)
        files = sorted(table.inputFiles())
        seen += [name, *store.fs.versions(files)] if files else [name, str(table.semanticHash())]
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()


def mark_checked(store: SnapshotStore, tables: StateTables, as_of: date, run_id: str,
                 weights: EvidenceWeights = DEFAULT_WEIGHTS) -> None:
    """Note that the inputs of attempt ``run_id`` passed their checks, so its complete tables may be reused."""
    store.fs.write_text(f"{store.run_dir(as_of, run_id)}/{CHECKED}", run_inputs(store, tables, weights))


def _reusable(store: SnapshotStore, tables: StateTables, as_of: date, run_id: str, weights: EvidenceWeights) -> bool:
    marker = f"{store.run_dir(as_of, run_id)}/{CHECKED}"
    return store.fs.exists(marker) and store.fs.read_text(marker) == run_inputs(store, tables, weights)


def _stage_listeners(store: SnapshotStore, tables: StateTables, as_of: date, run_id: str,
                     weights: EvidenceWeights) -> None:
    store.stage(rolled_and_scored_listeners(tables, as_of, weights), as_of, run_id, LISTENERS)


def _stage_stations(store: SnapshotStore, tables: StateTables, as_of: date, run_id: str,
                    weights: EvidenceWeights) -> None:
    # Scoring leaves counters alone, so the scored listener snapshot rolls
    # stations up exactly as the rolled, unscored table would.
    listeners = store.read_staged(as_of, run_id, LISTENERS)
    store.stage(stations_after(tables, listeners, as_of, weights), as_of, run_id, STATIONS)


def run_daily(tables: StateTables, as_of: date, store: SnapshotStore,
              weights: EvidenceWeights = DEFAULT_WEIGHTS, check: bool = True,
              run_id: str | None = None, on_error: str = "raise") -> RunResult:
    """One daily run: check, stage listeners, stage stations, publish both.

    With ``on_error="raise"`` (the default) any failure fails the run and
    nothing is published. With ``on_error="continue"`` each of the four
    steps is written on its own; a step that fails leaves its table as it
    was before that step, later steps still run on what the earlier steps
    left, both tables are published and the failed steps are returned.
    """
    if on_error not in ("raise", "continue"):
        raise ValueError("on_error must be 'raise' or 'continue'")
    run_id = run_id or store.new_run_id()
    if on_error == "continue":
        if check:
            check_inputs(tables)
        return _run_step_by_step(tables, as_of, store, weights, run_id)
    if check:
        check_schemas(tables)
        # The key check and the listener step read the inputs independently:
        # run them as concurrent jobs. Nothing is published unless both succeed.
        with ThreadPoolExecutor(max_workers=2) as pool:
            keys = pool.submit(check_keys, tables)
            staged = pool.submit(_stage_listeners, store, tables, as_of, run_id, weights)
            keys.result()
            staged.result()
    else:
        _stage_listeners(store, tables, as_of, run_id, weights)
    mark_checked(store, tables, as_of, run_id, weights)
    _stage_stations(store, tables, as_of, run_id, weights)
    store.publish(as_of, run_id, TABLES)
    return _result(store, as_of, run_id)


def _run_step_by_step(tables: StateTables, as_of: date, store: SnapshotStore, weights: EvidenceWeights,
                      run_id: str) -> RunResult:
    errors: dict[str, str] = {}

    def step(name: str, build, fallback: DataFrame, table: str) -> DataFrame:
        try:
            store.stage(build(), as_of, run_id, table)
            return store.read_staged(as_of, run_id, table)
        except Exception as error:
            errors[name] = str(error)
            return fallback

    listeners = step("rollover_listeners",
                     lambda: rollover_listeners(tables.listener_state, tables.listen_counts, as_of),
                     tables.listener_state, "rolled_listeners")
    stations = step("rollover_stations",
                    lambda: rollover_stations(tables.station_track_state, listeners, as_of),
                    tables.station_track_state, "rolled_stations")
    stations = step("score_stations", lambda: score_stations(stations, tables.track_totals, weights),
                    stations, STATIONS)
    listeners = step("score_listeners", lambda: score_listeners(listeners, tables.track_listener_totals, weights),
                     listeners, LISTENERS)
    if not all(store.is_complete(as_of, run_id, table) for table in TABLES):
        # A failed step may have left part of its table behind: both tables go to a new folder.
        run_id = store.new_run_id()
        for table, df in ((STATIONS, stations), (LISTENERS, listeners)):
            store.stage(df, as_of, run_id, table)
    store.publish(as_of, run_id, TABLES)
    result = _result(store, as_of, run_id)
    return RunResult(result.as_of, result.run_id, result.listeners, result.stations, tuple(errors), errors)


def _result(store: SnapshotStore, as_of: date, run_id: str) -> RunResult:
    return RunResult(as_of, run_id, store.read_staged(as_of, run_id, LISTENERS),
                     store.read_staged(as_of, run_id, STATIONS))


def resume_daily(tables: StateTables, as_of: date, store: SnapshotStore,
                 weights: EvidenceWeights = DEFAULT_WEIGHTS, check: bool = True) -> RunResult:
    """Finish the daily run for ``as_of``, whatever an earlier attempt left behind.

    Inputs are only ever read, so an attempt can have left nothing but staged
    folders. A published run is returned as it is. Otherwise the newest
    attempt whose listener snapshot is complete, checked and made from the
    same inputs and weights is finished: stations are
    rolled from that snapshot (never from older listener counters) unless its
    station snapshot is complete too, then both are published. A partly
    written folder is never read; such an attempt is abandoned for a new run.
    No step is applied twice to any row, because every step reads the inputs
    or this run's own complete snapshot.
    """
    done = store.published_run(as_of)
    if done is not None:
        return _result(store, as_of, done)
    if check:
        check_inputs(tables)
    for run_id in reversed(store.staged_runs(as_of)):
        if store.is_complete(as_of, run_id, LISTENERS) and _reusable(store, tables, as_of, run_id, weights):
            if not store.is_complete(as_of, run_id, STATIONS):
                if store.fs.exists(store.table_path(as_of, run_id, STATIONS)):
                    break  # a partial station folder: redo the run cleanly
                _stage_stations(store, tables, as_of, run_id, weights)
            store.publish(as_of, run_id, TABLES)
            return _result(store, as_of, run_id)
    return run_daily(tables, as_of, store, weights, check=False)


def backfill(tables: StateTables, first: date, last: date, store: SnapshotStore,
             weights: EvidenceWeights = DEFAULT_WEIGHTS) -> RunResult:
    """Run the daily maintenance for each date from ``first`` to ``last`` in order.

    Each run reads the state the previous run published; facts and context
    stay as given. Dates already published in ``store`` are skipped, so a
    stopped backfill resumes from the last completed date.
    """
    if last < first:
        raise ValueError("first must not be after last")
    check_inputs(tables)
    current = tables
    day = first
    result = None
    while day <= last:
        if store.published_run(day) is None:
            result = resume_daily(current, day, store, weights, check=False)
        else:
            result = _result(store, day, store.published_run(day))
        current = StateTables(result.listeners, result.stations, tables.listen_counts,
                              tables.track_totals, tables.track_listener_totals)
        day += timedelta(days=1)
    return result


# Split column for parallel reads of each table over JDBC.
JDBC_SPLIT_COLUMNS = {
    "listener_state": "user_id",
    "station_track_state": "track_id",
    "listen_counts": "user_id",
    "track_totals": "track_id",
    "track_listener_totals": "user_id",
}


def run_daily_jdbc(spark, conn, table_names: dict, as_of: date, store: SnapshotStore,
                   num_partitions: int = 16, weights: EvidenceWeights = DEFAULT_WEIGHTS) -> RunResult:
    """The daily run against tables held in a database.

    ``table_names`` maps each of the five inputs to its database table. All
    five are read in parallel ranges, the run is staged and published to
    ``store`` as usual, and only then are both database state tables
    replaced, together, from the staged snapshot.
    """
    frames = {
        name: read_jdbc(spark, conn, table_names[name], JDBC_SPLIT_COLUMNS[name], num_partitions,
                        schema=TABLE_SCHEMAS[name])
        for name in JDBC_SPLIT_COLUMNS
    }
    result = run_daily(StateTables(**frames), as_of, store, weights)
    publish_jdbc(spark, conn, {table_names[LISTENERS]: result.listeners, table_names[STATIONS]: result.stations},
                 store.run_dir(as_of, result.run_id) + "/jdbc_stage")
    return result
