"""Command-line interface: one subcommand per job, for a scheduler or ``spark-submit`` to call.

A failed job logs the error and exits with status 1.
"""

import logging
import os
import time
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from hyeto.models.climate import build_climate_profiles, cluster_profiles
from hyeto.models.forecasts import backtest, train_amount_model, train_classifier
from hyeto.models.per_place import train_place_models
from hyeto.models.selection import select_classifier
from hyeto.operators.labelling import HORIZON_TOLERANCE_SECONDS
from hyeto.plans import backfill, incremental, rebuild
from hyeto.plans.catalog import load_catalog, merge_catalog, get_latest_entries
from hyeto.plans.compaction import compact
from hyeto.plans.export import export_records
from hyeto.plans.ingest import ingest, journal_table, create_run, load_recorded_ingest
from hyeto.plans.publication import publish_bronze
from hyeto.plans.widening import PayloadField, widen_silver
from hyeto.quality.raw_files import quarantine
from hyeto.quality.readings import check_ranges
from hyeto.reports import REPORTS, describe_reports
from hyeto.session import start_session
from hyeto.sources.bronze import bronze_table, read_bronze_stream
from hyeto.sources.catalog import catalog_table, read_catalog_files
from hyeto.sources.http_service import HttpService
from hyeto.sources.layers import gold_table, read_readings, read_records, silver_table
from hyeto.sources.service import Service
from hyeto.sources.stored_table import StoredTable
from hyeto.streaming import alerts, layers, live_tables
from hyeto.streaming.runner import BATCH_BYTES, run_foreach_batch, read_table_stream
from hyeto.workspace import Workspace

log = logging.getLogger("hyeto")

# Read from the environment, because command lines show up in process lists and logs.
API_KEY_VARIABLE = "WEATHER_API_KEY"

TRAINERS = {
    "classifier": train_classifier,
    "amount": train_amount_model,
    "per-place": lambda readings, models_dir, _workspace: train_place_models(
        readings, models_dir
    ),
    "best": select_classifier,
    "backtest": backtest,
    "climate": lambda readings, *args: cluster_profiles(
        build_climate_profiles(readings), *args
    ),
}

STREAMS = {
    "silver": layers.add_to_silver,
    "labels": layers.update_labels,
    "scores": layers.add_scores,
    "conditions": live_tables.update_conditions,
    "hourly-rain": live_tables.update_hourly_rain,
    "heavy-rain": alerts.update_heavy_rain_alerts,
    "fetch-errors": alerts.update_fetch_error_alerts,
    "silence": alerts.update_silence_alerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        args.job(start_session(f"hyeto-{args.command}"), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)
    return 0


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Poll every place in the catalogue and write the responses to bronze."""
    ingest(*_prepare_polling(spark, args), args.bronze, args.min_success_ratio)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, clean and label, in that order."""
    full_rebuild = partial(rebuild.run_all, start_at=args.start_at)
    run = incremental.run_incrementally if args.incremental else full_rebuild
    run(
        *_prepare_polling(spark, args),
        args.lake,
        min_success_ratio=args.min_success_ratio,
    )


def _run_export_records(spark: SparkSession, args: Namespace) -> None:
    """Append ingested payloads to the typed bronze records."""
    _existing(journal_table(spark, args.bronze))
    export_records(spark, args.bronze, args.records, args.since)


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from all raw JSON."""
    rebuild.rebuild_silver(spark, args.bronze, args.silver)


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold from silver."""
    if args.horizon is None:
        rebuild.rebuild_gold(
            spark, args.silver, args.gold, drop_unlabelled=args.drop_unlabelled
        )
    else:
        rebuild.rebuild_gold_by_horizon(
            spark, args.silver, args.gold, args.horizon, args.tolerance
        )


def _run_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from typed bronze records."""
    rebuild.rebuild_from_records(
        read_records(spark, args.records), args.silver, args.gold
    )


def _run_merge_silver(spark: SparkSession, args: Namespace) -> None:
    """Upsert new typed bronze records into silver."""
    incremental.merge_new_records(spark, args.records, args.silver)


def _run_refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Upsert new typed bronze records into gold and log the changed labels."""
    incremental.refresh_from_new_records(spark, args.records, args.gold, args.changes)


def _run_widen_silver(spark: SparkSession, args: Namespace) -> None:
    """Add payload fields to silver as new columns and backfill them from bronze."""
    _existing(silver_table(spark, args.silver).recovered())
    fields = [
        PayloadField(path, name, DataType.fromDDL(dtype))
        for path, name, dtype in args.field
    ]
    widen_silver(spark, args.bronze, args.silver, fields)


def _run_publish_bronze(spark: SparkSession, args: Namespace) -> None:
    """Export the payloads in bronze, or in one date partition, as plain JSON Lines."""
    publish_bronze(spark, _existing(bronze_table(spark, args.bronze)).path, args.output)


def _run_backfill_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of gold dates in place."""
    silver_df = _existing(silver_table(spark, args.silver)).read()
    backfill.backfill_gold(silver_df, args.gold, args.first, args.last)


def _run_check_gold(spark: SparkSession, args: Namespace) -> None:
    """List the gold dates that are out of sync with silver, and fail if there are any."""
    gold_df = gold_table(spark, args.gold).read()
    stale = sorted(
        backfill.find_stale_dates(read_readings(spark, args.silver), gold_df).collect()
    )
    for row in stale:
        log.warning("%s is %s: %d readings in silver, %d in gold", *row)
    if stale:
        raise RuntimeError(
            f"gold needs a backfill from {stale[0].date} to {stale[-1].date}"
        )


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact bronze, or one date partition, into an archive of large files."""
    compact(_read_raw_files(spark, args), args.archive)


def _run_merge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert catalogue files into the stored catalogue."""
    with Workspace(spark, "catalog") as workspace:
        merge_catalog(
            read_catalog_files(spark, args.files), args.catalog, args.rejects, workspace
        )


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split raw files into accepted and quarantined sets."""
    quarantine(_read_raw_files(spark, args), args.output)


def _run_check_ranges(spark: SparkSession, args: Namespace) -> None:
    """Report out-of-range values in silver and quarantine the affected readings."""
    violations_df = check_ranges(read_readings(spark, args.silver), args.quarantine)
    violations_df.write.parquet(args.output, "overwrite")


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model, and write its evaluation results."""
    with Workspace(spark, "train") as workspace:
        results_df = TRAINERS[args.kind](
            read_readings(spark, args.silver), args.model, workspace
        )
        results_df.write.parquet(args.output, "overwrite")


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from files arriving in a directory."""
    update = STREAMS[args.kind]
    if args.kind == "scores":
        update = partial(
            update, model=PipelineModel.load(_get_required_option(args, "model"))
        )
    if args.kind == "hourly-rain":
        update = partial(update, places=_load_places(spark, args))
    if args.kind == "silver":
        stream = read_bronze_stream(spark, args.input, args.batch_bytes)
    else:
        table = "api_responses" if args.kind == "fetch-errors" else "bronze_readings"
        stream = read_table_stream(spark, args.input, table, args.batch_bytes)
    run_foreach_batch(
        stream, lambda batch: update(batch, args.output), args.checkpoint, args.every
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a lake or dataset and write it as Parquet."""
    REPORTS[args.name](spark, args.data).write.parquet(args.output, "overwrite")


def _prepare_polling(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, Service]:
    if args.recorded:
        return load_recorded_ingest(spark, args.recorded)
    api_key = os.environ.get(API_KEY_VARIABLE, "")
    service = HttpService(args.url, api_key, args.user_agent, tasks=args.tasks)
    log.info("to resume this run, pass --started-at %s", args.started_at.isoformat())
    return _load_places(spark, args), create_run(spark, args.started_at), service


def _load_places(spark: SparkSession, args: Namespace) -> DataFrame:
    table = catalog_table(spark, _get_required_option(args, "catalog"))
    if table.is_new():
        return get_latest_entries(load_catalog(read_catalog_files(spark, args.catalog)))
    return table.read()


def _read_raw_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return _existing(bronze_table(spark, args.bronze)).read()


def _existing(table: StoredTable) -> StoredTable:
    """Return the table, raising ``ValueError`` if it does not exist.

    A missing table reads as empty, which would hide a mistyped path.
    """
    if table.is_new():
        raise ValueError(f"there is no table at {table.path}")
    return table


def _get_required_option(args: Namespace, option: str) -> str:
    if not getattr(args, option):
        raise ValueError(f"--{option} is required here")
    return getattr(args, option)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hyeto", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    run = add_command("run", _run, "lake")
    mode = run.add_mutually_exclusive_group()
    mode.add_argument("--start-at", choices=rebuild.LAYERS, default="bronze")
    mode.add_argument(
        "--incremental", action="store_true", help="update instead of rebuilding"
    )
    for polling in (run, add_command("ingest", _ingest, "bronze")):
        source = polling.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--url", help=f"the service; its key is read from {API_KEY_VARIABLE}"
        )
        source.add_argument(
            "--recorded", metavar="PATH", help="replay a data set's runs instead"
        )
        polling.add_argument(
            "--catalog", metavar="PATH", help="JSON files or the stored catalogue"
        )
        polling.add_argument("--user-agent", default="hyeto")
        polling.add_argument(
            "--tasks", type=int, help="how many tasks poll at the same time"
        )
        polling.add_argument(
            "--started-at", type=_parse_timestamp, default=datetime.now(UTC)
        )
        polling.add_argument("--min-success-ratio", type=float, default=0.0)

    add_command("silver", _run_silver, "bronze", "silver")
    gold = add_command("gold", _run_gold, "silver", "gold")
    gold.add_argument(
        "--drop-unlabelled", action="store_true", help="leave out last readings"
    )
    gold.add_argument(
        "--horizon", type=int, metavar="SECONDS", help="label by time, not by row"
    )
    gold.add_argument(
        "--tolerance", type=int, metavar="SECONDS", default=HORIZON_TOLERANCE_SECONDS
    )
    export = add_command("export-records", _run_export_records, "bronze", "records")
    export.add_argument(
        "--since", type=date.fromisoformat, metavar="DATE", help="skip older runs"
    )
    add_command("history", _run_history, "records", "silver", "gold")
    add_command("merge-silver", _run_merge_silver, "records", "silver")
    add_command("refresh-gold", _run_refresh_gold, "records", "gold", "changes")
    add_command("check-gold", _run_check_gold, "silver", "gold")
    backfill_parser = add_command("backfill-gold", _run_backfill_gold, "silver", "gold")
    for flag in ("--first", "--last"):
        backfill_parser.add_argument(
            flag, type=date.fromisoformat, required=True, metavar="DATE"
        )
    widen = add_command("widen-silver", _run_widen_silver, "bronze", "silver")
    field_metavar = ("PATH", "NAME", "TYPE")
    widen.add_argument(
        "--field", nargs=3, action="append", required=True, metavar=field_metavar
    )
    add_command("publish-bronze", _run_publish_bronze, "bronze", "output")
    add_command("compact", _run_compact, "bronze", "archive")
    add_command("merge-catalog", _run_merge_catalog, "files", "catalog", "rejects")
    add_command("quarantine", _run_quarantine, "bronze", "output")
    add_command("check-ranges", _run_check_ranges, "silver", "quarantine", "output")
    add_command("train", _run_train, "silver", "model", "output").add_argument(
        "kind", choices=TRAINERS
    )
    report = add_command("report", _run_report, "data", "output")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of those below"
    )
    report.epilog, report.formatter_class = (
        describe_reports(),
        RawDescriptionHelpFormatter,
    )

    stream = add_command("stream", _stream, "input", "output", "checkpoint")
    stream.add_argument("kind", choices=STREAMS)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running at this interval"
    )
    stream.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)
    stream.add_argument("--model", metavar="PATH", help="the classifier for scores")
    stream.add_argument("--catalog", metavar="PATH", help="the places for hourly-rain")
    return parser
