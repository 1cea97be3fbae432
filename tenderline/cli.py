"""Run the jobs and queries from a shell or a scheduler."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tenderline.analytics.quality import check_foreign_keys, profile_inputs
from tenderline.functions.text import matches_any
from tenderline.operators.changes import ids_changed_since
from tenderline.operators.headers import get_purchase_codes
from tenderline.operators.history import SERIES_KEY, build_named_timeline
from tenderline.operators.key_sets import KeySet
from tenderline.plans.committees import deliver_committee_dates
from tenderline.plans.corrections import reconcile
from tenderline.plans.extracts import Extracts
from tenderline.plans.refresh import ForecastError, refresh, refresh_codes, refresh_days
from tenderline.plans.replay import replay
from tenderline.plans.retraction import retract
from tenderline.plans.upkeep import compact_history, read_effective_history
from tenderline.queries.catalog import QUERIES
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.session import build_session
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.tables import InputError, Tables, table_path
from tenderline.streaming import landing, monitors
from tenderline.streaming.job import read_stream
from tenderline.streaming.refresh import ReconcileJob, RefreshJob

STREAM_JOBS = {
    "refresh": RefreshJob,
    "reconcile": ReconcileJob,
    "ingest": landing.LogIngestJob,
    "field-values": landing.FieldValuesJob,
    "daily-transitions": monitors.DailyTransitionsJob,
    "approval-times": monitors.ApprovalTimesJob,
    "silences": monitors.SilencesJob,
    "slip-alerts": monitors.SlipAlertsJob,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 for bad input tables or a strict refresh that failed."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except (InputError, ForecastError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _list(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a ready-made query."""
    query = QUERIES[options.name]
    offered = {
        "settings": _load_settings(options),
        "model_path": options.model,
        "store_path": options.store,
    }
    parameters = {
        name: offered[name]
        for name in inspect.signature(query).parameters
        if name in offered
    }
    _write_or_show(query(build_session(), options.input, **parameters), options)


def _check(options: Namespace) -> None:
    """Check the input tables, and quarantine rows whose references lead nowhere."""
    tables = _load_tables(options)
    profile_inputs(tables).show(truncate=False)
    check_foreign_keys(tables, options.quarantine, _new_run_id()).show(truncate=False)


def _refresh(options: Namespace) -> None:
    """Recompute timelines and append what changed to a history store."""
    tables = _load_tables(options)
    settings = _load_settings(options)
    store, extracts = _open_store(tables, options)
    run_id = options.run_id or _new_run_id()
    if options.code:
        result = refresh_codes(tables, settings, store, run_id, options.code, extracts)
    else:
        since = options.changed_since
        chosen = (
            partial(ids_changed_since, dated=tables, since=since) if since else None
        )
        result = refresh(tables, settings, store, run_id, chosen, extracts)
    result.summary().show(truncate=False)
    if options.strict:
        result.raise_on_error()


def _reconcile(options: Namespace) -> None:
    """Find what the source has added, corrected or deleted, and refresh the purchases that it reaches."""
    tables = _load_tables(options)
    store, extracts = _open_store(tables, options)
    result = reconcile(
        tables,
        _load_settings(options),
        store,
        options.run_id or _new_run_id(),
        extracts,
    )
    result.summary().show(truncate=False)


def _retract(options: Namespace) -> None:
    """Withdraw stored dates that the evidence no longer supports, and refresh their purchases."""
    tables = _load_tables(options)
    store, extracts = _open_store(tables, options)
    result = retract(
        tables,
        _load_settings(options),
        store,
        options.run_id or _new_run_id(),
        extracts,
    )
    result.explained.groupBy("reason").count().orderBy("reason").show()


def _daily(options: Namespace) -> None:
    """Refresh a history store for each working day up to today that it has not had yet."""
    tables = _load_tables(options)
    settings = _load_settings(options)
    days = tables.calendar.working_days(options.since, settings.today)
    if not days:
        raise InputError(
            f"the calendar has no working day from {options.since} to {settings.today}"
        )
    store, extracts = _open_store(tables, options)
    appended = refresh_days(tables, settings, store, days, extracts)
    appended.groupBy("run_date").count().orderBy("run_date").show(len(days))


def _committee(options: Namespace) -> None:
    """Add committee dates to a history store, and refresh the purchases that they belong to."""
    tables = _load_tables(options)
    store, extracts = _open_store(tables, options)
    dates = tables.spark.read.parquet(options.dates)
    tables.replace(forecast_history=dates).validate("forecast_history")
    result = deliver_committee_dates(
        tables, _load_settings(options), store, options.delivery, dates, extracts
    )
    result.summary().show(truncate=False)


def _replay(options: Namespace) -> None:
    """Write the timelines that the rules would have given on earlier days."""
    replayed = replay(
        _load_tables(options), _load_settings(options), options.day, options.output
    )
    replayed.groupBy("run_date").count().orderBy("run_date").show(len(options.day))


def _show(options: Namespace) -> None:
    """Print the stored timeline of the purchase with a code."""
    tables = _load_tables(options)
    chosen = KeySet(
        get_purchase_codes(tables)
        .where(matches_any("code", options.code))
        .select("purchase_id")
    )
    if options.store:
        history = read_effective_history(
            tables, _open_store(tables, options)[0], chosen, options.as_of
        )
    else:
        history = tables.find("forecast_history", "purchase_id", chosen)
    timeline = build_named_timeline(history, tables.codes, tables.card_state)
    timeline.orderBy(*SERIES_KEY).show(options.rows, truncate=False)


def _commits(options: Namespace) -> None:
    """List the numbers and names of the commits of a history store."""
    for commit_no, name in enumerate(
        HistoryStore(build_session(), options.store).commits(), 1
    ):
        print(commit_no, name)


def _changes(options: Namespace) -> None:
    """Tell what the commits of a history store after a given one changed in the current timelines."""
    history = _open_store(_load_tables(options), options)[0].snapshot()
    _write_or_show(history.changes(options.since), options)
    print(f"up to commit {history.commit_no}")


def _superseded(options: Namespace) -> None:
    """List the folders of a history store and its extracts, or of a streaming job, that can be deleted."""
    store = HistoryStore(build_session(), options.store)
    patience = timedelta(hours=options.hours)
    for path in (*store.superseded(patience), *Extracts.of(store).superseded(patience)):
        print(path)


def _stream(options: Namespace) -> None:
    """Start or resume a streaming job."""
    tables = _load_tables(options)
    job = STREAM_JOBS[options.job](tables, options.folder, _load_settings(options))
    path = table_path(options.input, job.source)
    stream = read_stream(
        tables.spark, path, job.source, maxFilesPerTrigger=options.files_per_batch
    )
    job.start(stream, options.every).awaitTermination()


def _result(options: Namespace) -> None:
    """Read what a streaming job has committed so far, even while it runs."""
    job = STREAM_JOBS[options.job](
        _load_tables(options), options.folder, _load_settings(options)
    )
    _write_or_show(job.result(), options)


def _compact(options: Namespace) -> None:
    """Write the history without its repeated versions as a new store."""
    tables = _load_tables(options)
    kept = compact_history(
        _load_history(tables, options), options.output, base=tables.forecast_history
    )
    print(f"{kept.count()} rows kept")


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)


def _new_run_id() -> str:
    return f"{datetime.now():%Y-%m-%dT%H%M%S.%f}"


def _open_store(tables: Tables, options: Namespace) -> tuple[HistoryStore, Extracts]:
    store = HistoryStore(tables.spark, options.store, tables.forecast_history)
    return store, Extracts(tables.spark, f"{store.path}/extracts")


def _load_history(tables: Tables, options: Namespace) -> DataFrame:
    history = tables.forecast_history
    return (
        HistoryStore(tables.spark, options.store, history).read()
        if options.store
        else history
    )


def _load_tables(options: Namespace) -> Tables:
    tables = Tables.from_parquet(build_session(), options.input, options.catalog)
    if options.card_state:
        tables = tables.replace(
            card_state=tables.spark.read.parquet(options.card_state)
        )
    return tables.validate()


def _load_settings(options: Namespace) -> Settings:
    settings = (
        Settings.from_toml(options.settings) if options.settings else DEFAULT_SETTINGS
    )
    return (
        replace(settings, today=options.today, follows_clock=False)
        if options.today
        else settings
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tenderline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    inputs = ArgumentParser(add_help=False)
    inputs.add_argument("--input", required=True, help="folder of the Parquet tables")
    inputs.add_argument(
        "--settings",
        help="TOML file of settings; default: those of settings.example.toml",
    )
    inputs.add_argument("--today", type=date.fromisoformat, help="the day to run for")
    two_sources = ArgumentParser(add_help=False, parents=[inputs])
    two_sources.add_argument(
        "--catalog", help="folder of the lot catalog, if it is not in --input"
    )
    two_sources.add_argument(
        "--card-state", help="Parquet table of card states that confirm sittings"
    )
    stored = ArgumentParser(add_help=False, parents=[two_sources])
    stored.add_argument("--store", required=True, help="folder of the writable history")
    named_run = ArgumentParser(add_help=False, parents=[stored])
    named_run.add_argument(
        "--run-id", help="name of the run; a name that was used before is not run again"
    )
    store_alone = ArgumentParser(add_help=False)
    store_alone.add_argument(
        "--store", required=True, help="folder of the writable history"
    )

    command(_list)

    query = command(_query, inputs)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", help="new folder for the result; default: print the first rows"
    )
    query.add_argument(
        "--model", help="folder in which a prediction saves its model, or finds it"
    )
    query.add_argument(
        "--store", help="lasting history for a query that reads or writes one"
    )

    command(_check, two_sources).add_argument(
        "--quarantine", required=True, help="folder for orphan rows"
    )

    refreshing = command(_refresh, named_run)
    refreshing.add_argument(
        "--strict", action="store_true", help="exit with 1 if any purchase has an error"
    )
    chosen = refreshing.add_mutually_exclusive_group()
    chosen.add_argument(
        "--code",
        action="append",
        help="only the purchase with this code; may be repeated",
    )
    chosen.add_argument(
        "--changed-since",
        type=datetime.fromisoformat,
        help="only purchases changed since",
    )

    command(_reconcile, named_run)
    command(_retract, named_run)

    daily = command(_daily, stored)
    daily.add_argument(
        "--since",
        type=date.fromisoformat,
        required=True,
        help="the first day to run for",
    )

    committee = command(_committee, stored)
    committee.add_argument(
        "--dates", required=True, help="Parquet table with the columns of the history"
    )
    committee.add_argument(
        "--delivery", required=True, help="name of the delivery; repeat it to resume"
    )

    replaying = command(_replay, two_sources)
    replaying.add_argument("day", nargs="+", type=date.fromisoformat)
    replaying.add_argument(
        "--output", required=True, help="folder of the table; days in it are skipped"
    )

    show = command(_show, two_sources)
    show.add_argument("code")
    show.add_argument("--store", help="history store whose added rows are included")
    show.add_argument(
        "--as-of", type=int, help="number of the last commit of the store to include"
    )
    show.add_argument("--rows", type=int, default=200, help="the most rows to print")

    command(_commits, store_alone)

    changes = command(_changes, stored)
    changes.add_argument(
        "--since", type=int, default=0, help="number of the last commit already seen"
    )
    changes.add_argument(
        "--output", help="new folder for the changes; default: print the first rows"
    )

    superseded = command(_superseded, store_alone)
    superseded.add_argument(
        "--hours", type=float, default=24, help="the longest that any reader takes"
    )

    job = ArgumentParser(add_help=False, parents=[two_sources])
    job.add_argument("job", choices=STREAM_JOBS)
    job.add_argument(
        "--folder", required=True, help="folder of the job's checkpoint and tables"
    )
    stream = command(_stream, job)
    stream.add_argument(
        "--every",
        help="time between batches, as '1 minute'; default: catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    command(_result, job).add_argument(
        "--output", help="new folder for it; default: print the first rows"
    )

    compacting = command(_compact, two_sources)
    compacting.add_argument(
        "--store", help="history store whose added rows are included"
    )
    compacting.add_argument("--output", required=True, help="folder of the new store")
    return parser
