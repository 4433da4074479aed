"""The command line: one job, stream or query per call. When to call it is left to a scheduler."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom import queries
from tickerloom.jobs import (
    backups,
    breadth,
    document_import,
    fetch_queue,
    indicators,
    intake,
    integrity,
    landing_status,
    loading,
    planning,
    prices,
    recent,
    repair,
    reports,
    runs,
    scores,
    setup,
    symbols,
    trade_log,
    trends,
    views,
)
from tickerloom.jobs.common import resolve_as_of
from tickerloom.learning import (
    range_forecast,
    reward_weights,
    sectors,
    segments,
    target_hit,
)
from tickerloom.operators.browsing import browse
from tickerloom.plans.sizing import Account
from tickerloom.quality.tables import reconcile
from tickerloom.research.feedback import replay_feedback_loop
from tickerloom.session import build_session, create_parameter_df
from tickerloom.sources.files import table_path
from tickerloom.sources.responses import read_llm_replies, read_responses
from tickerloom.sources.tables import (
    DAILY_BARS,
    DERIVED_TABLES,
    INTRADAY_BARS,
    RAW_FUNDAMENTALS,
    RAW_LISTINGS,
    RAW_PRICES,
    RAW_REPLIES,
    STORED_TABLES,
    TRADES,
    Table,
)
from tickerloom.sources.warehouse import DEFAULT_BUCKETS, Warehouse
from tickerloom.streaming import feed as live_feed
from tickerloom.streaming import plans as live_plans
from tickerloom.streaming import prices as live_prices
from tickerloom.streaming.runner import read_stream


@dataclass(frozen=True)
class Call:
    """Spark session and parsed options for one CLI invocation, with accessors that build job arguments."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        """The configured warehouse. Must be initialized, so a mistyped path is not treated as an empty warehouse."""
        warehouse = Warehouse(
            self.spark,
            self.options.warehouse,
            self.options.start_from,
            self.options.buckets,
        )
        if getattr(
            self.options, "name", None
        ) != "init_warehouse" and not warehouse.exists(DAILY_BARS):
            raise SystemExit(
                f"{warehouse.root} is not set up; run the job init_warehouse or give --start-from"
            )
        return warehouse

    @property
    def as_of(self) -> date | None:
        return self.options.as_of

    @property
    def now(self) -> datetime | None:
        return self.options.now

    @property
    def account(self) -> Account:
        return Account(self.options.equity, self.options.risk_share)

    @property
    def run_options(self) -> runs.RunOptions:
        opts = self.options
        return runs.RunOptions(
            self.account,
            opts.exclude,
            opts.rate_sectors,
            opts.as_written,
            opts.macd_beta,
        )

    def reader(self) -> SparkSession:
        """Publish the warehouse's tables and views and return a session that resolves them by unqualified name."""
        views.publish(self.warehouse, self.options.database)
        return views.reader_session(self.spark, self.options.database, self.as_of)

    def documents(self) -> DataFrame:
        """Load company documents from ``--document-files`` if set, otherwise from the raw fundamentals table."""
        if self.options.document_files:
            return document_import.import_document_files(
                self.warehouse, self.options.document_files
            )
        return self.landed(RAW_FUNDAMENTALS)

    def required(self, option: str):
        if (value := getattr(self.options, option)) is None:
            raise SystemExit(f"{self.options.name} needs --{option.replace('_', '-')}")
        return value

    @property
    def landing(self) -> str:
        return self.required("landing")

    def landed(self, table: Table) -> DataFrame:
        return read_responses(self.spark, self.landing, table)


JOBS: dict[str, Callable[[Call], DataFrame | None]] = {
    "init_warehouse": lambda c: setup.init_warehouse(
        c.warehouse,
        c.options.load_from,
        c.as_of,
        c.now,
        c.options.reset,
        c.options.database,
    ),
    "publish_live_views": lambda c: views.object_sizes(c.reader(), c.options.database),
    "daily_close_run": lambda c: runs.daily_close_run(
        c.warehouse, c.landing, c.as_of, c.now, c.run_options
    ),
    "morning_run": lambda c: runs.morning_run(
        c.warehouse, c.landing, c.as_of, c.now, c.run_options
    ),
    "catch_up_run": lambda c: runs.catch_up_run(
        c.warehouse, c.landing, c.as_of, c.now, c.run_options
    ),
    "sync_symbols": lambda c: symbols.sync_symbols(c.warehouse, c.landed(RAW_LISTINGS)),
    "sync_fundamentals": lambda c: symbols.sync_fundamentals(
        c.warehouse, c.landed(RAW_LISTINGS), c.documents(), c.now
    ),
    "import_document_files": lambda c: document_import.import_document_files(
        c.warehouse, c.required("document_files")
    ),
    "onboard_new_listings": lambda c: intake.onboard_new_listings(
        c.warehouse, c.landing, c.now
    ),
    "intake_report": lambda c: intake.intake_report(
        c.warehouse, c.landed(RAW_PRICES), c.landed(RAW_FUNDAMENTALS)
    ),
    "landing_status": lambda c: landing_status.landing_status(c.warehouse, c.landing),
    "record_symbol_versions": lambda c: symbols.record_symbol_versions(
        c.warehouse, c.landed(RAW_LISTINGS)
    ),
    "publish_requests": lambda c: symbols.publish_requests(
        c.warehouse, c.landed(RAW_LISTINGS), c.required("as_of")
    ),
    "record_quarterly_financials": lambda c: symbols.record_quarterly_financials(
        c.warehouse, c.landed(RAW_FUNDAMENTALS)
    ),
    "publish_fetch_queue": lambda c: fetch_queue.publish_fetch_queue(
        c.warehouse, c.landing, c.as_of
    ),
    "ingest_intraday": lambda c: prices.ingest_intraday(
        c.warehouse, c.landed(RAW_PRICES)
    ),
    "ingest_index": lambda c: prices.ingest_index(c.warehouse, c.landed(RAW_PRICES)),
    "ingest_new_prices": lambda c: intake.ingest_new_prices(
        c.warehouse, c.landing, c.as_of
    ),
    "backfill_daily_bars": lambda c: prices.backfill_daily_bars(
        c.warehouse, c.landed(RAW_PRICES)
    ),
    "rebuild_daily_bars": lambda c: prices.rebuild_daily_bars(
        c.warehouse, c.landed(RAW_PRICES)
    ),
    "archive_intraday_bars": lambda c: prices.archive_intraday_bars(
        c.warehouse, c.landed(RAW_PRICES)
    ),
    "populate_indicators": lambda c: indicators.populate_indicators(
        c.warehouse, c.as_of
    ),
    "update_indicators": lambda c: recent.update_indicators(
        c.warehouse, resolve_as_of(c.warehouse, c.as_of)
    ),
    "incremental_indicators": lambda c: indicators.incremental_indicators(
        c.warehouse, c.landed(RAW_PRICES)
    ),
    "populate_macd": lambda c: indicators.populate_macd(c.warehouse, c.as_of),
    "populate_beta": lambda c: indicators.populate_beta(c.warehouse, c.as_of),
    "advance_trends": lambda c: trends.advance_trends(c.warehouse, c.as_of),
    "advance_macd_beta": lambda c: trends.advance_macd_beta(c.warehouse, c.landing),
    "weekly_risk": lambda c: scores.weekly_risk(c.warehouse, c.as_of),
    "weekly_reward": lambda c: scores.weekly_reward(
        c.warehouse, c.as_of, c.options.rate_sectors, c.options.as_written
    ),
    "weekly_scores": lambda c: scores.weekly_scores(c.warehouse, c.as_of),
    "backfill_risk": lambda c: scores.backfill_risk(c.warehouse),
    "backfill_reward": lambda c: scores.backfill_reward(c.warehouse),
    "bootstrap_scores": lambda c: scores.bootstrap_scores(c.warehouse, c.as_of),
    "breadth_rotation": lambda c: breadth.breadth_rotation(
        c.warehouse, c.as_of, c.now, c.options.exclude, c.options.as_written
    ),
    "backfill_breadth": lambda c: breadth.backfill_breadth(c.warehouse, c.now),
    "backfill_rotation": lambda c: breadth.backfill_rotation(c.warehouse),
    "populate_sector_momentum": lambda c: breadth.populate_sector_momentum(c.warehouse),
    "summarize_activity": lambda c: breadth.summarize_activity(c.warehouse),
    "weekly_plan": lambda c: planning.weekly_plan(
        c.warehouse, c.as_of, c.account, c.options.exclude
    ),
    "publish_weekly_plan": lambda c: planning.publish_weekly_plan(
        c.warehouse,
        read_llm_replies(c.spark, c.landing),
        c.as_of,
        c.account,
        c.options.exclude,
    ),
    "retune_weights": lambda c: planning.retune_weights(
        c.warehouse,
        c.as_of,
        c.now,
        trade_log.CLEANED_TRADES if c.options.cleaned_trades else TRADES,
    ),
    "clean_trade_log": lambda c: trade_log.clean_trade_log(c.warehouse),
    "eod_report": lambda c: reports.eod_report(
        c.warehouse, c.landed(RAW_REPLIES), c.as_of
    ),
    "publish_messages": lambda c: reports.publish_messages(
        c.warehouse, c.landed(RAW_REPLIES)
    ),
    "check_constraints": lambda c: integrity.check_constraints(
        c.warehouse, derived=c.options.derived
    ),
    "audit_derived_tables": lambda c: repair.audit_derived_tables(
        c.warehouse, c.options.macd_beta
    ),
    "repair_derived_tables": lambda c: repair.repair_derived_tables(
        c.warehouse, c.now, c.options.macd_beta
    ),
    "replay_feedback_loop": lambda c: replay_feedback_loop(c.warehouse, c.account),
    "learn_reward_weights": lambda c: reward_weights.learn_reward_weights(c.warehouse),
    "learn_target_hit": lambda c: target_hit.learn_target_hit(
        c.warehouse, c.required("holdout_from")
    ),
    "learn_range_forecast": lambda c: range_forecast.learn_range_forecast(
        c.warehouse, c.required("holdout_from")
    ),
    "learn_symbol_segments": lambda c: segments.learn_symbol_segments(c.warehouse),
    "learn_missing_sectors": lambda c: sectors.learn_missing_sectors(c.warehouse),
}

# Options that affect results, mapped to the jobs that support them. All other jobs reject these options.
_JOBS_BY_OPTION = {
    "exclude": "breadth_rotation weekly_plan publish_weekly_plan morning_run daily_close_run catch_up_run".split(),
    "rate_sectors": "weekly_reward daily_close_run catch_up_run".split(),
    "as_written": "weekly_reward breadth_rotation daily_close_run catch_up_run".split(),
    "macd_beta": "daily_close_run catch_up_run audit_derived_tables repair_derived_tables".split(),
    "cleaned_trades": ["retune_weights"],
    "derived": ["check_constraints"],
    "document_files": ["sync_fundamentals", "import_document_files"],
}

TABLES = {table.name: table for table in (*STORED_TABLES, *DERIVED_TABLES)}

# Maps each stream name to its job function and the source tables it reads from the landing directory.
STREAMS = {
    "daily_bars": (live_feed.stream_daily_bars, INTRADAY_BARS),
    "intraday_breadth": (live_feed.stream_intraday_breadth, INTRADAY_BARS),
    "feed_runs": (live_feed.stream_feed_runs, INTRADAY_BARS),
    "fill_checks": (live_feed.stream_fill_checks, TRADES, INTRADAY_BARS),
    "upsert_bars": (live_prices.stream_upsert_bars, RAW_PRICES),
    "latest_scores": (live_prices.stream_latest_scores, DAILY_BARS),
    "plan_status": (live_plans.stream_plan_status, DAILY_BARS),
    "plan_alerts": (live_plans.stream_plan_alerts, INTRADAY_BARS),
    "plan_results": (live_plans.stream_plan_results, TRADES),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name not in ("inputs", "sql")
    ]
    modules = [importlib.import_module(f"{queries.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _job(call: Call) -> DataFrame | None:
    for option, supported_jobs in _JOBS_BY_OPTION.items():
        if getattr(call.options, option) and call.options.name not in supported_jobs:
            raise SystemExit(
                f"{call.options.name} does not take --{option.replace('_', '-')}"
            )
    return JOBS[call.options.name](call)


def _stream(call: Call) -> None:
    job, *tables = STREAMS[call.options.name]
    options = call.options
    inputs = [
        read_stream(
            call.spark, t, table_path(options.landing, t), options.files_per_batch
        )
        for t in tables
    ]
    job(call.warehouse, *inputs, every=options.every).awaitTermination()


def _query(call: Call) -> DataFrame:
    query = get_named_queries()[call.options.name]
    if call.as_of is None:
        return query(call.spark, call.options.data)
    if "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{call.options.name} does not take --as-of")
    return query(call.spark, call.options.data, as_of=call.as_of)


def _sql(call: Call) -> DataFrame:
    return call.reader().sql(call.options.statement)


def _browse(call: Call) -> DataFrame:
    name = call.options.name
    df = (
        call.warehouse.read(TABLES[name])
        if name in TABLES
        else call.reader().table(name)
    )
    return browse(df, call.options.symbol).orderBy("row_no")


def _load(call: Call) -> DataFrame:
    warehouse = call.warehouse
    table = TABLES[call.options.name]
    df = call.spark.read.parquet(call.options.path)
    if table == TRADES and "id" not in df.columns:
        return loading.append_trades(warehouse, df)
    if table in views.CONFIG_VIEWS.values():
        loading.change_config(warehouse, {table: df}, call.now)
    else:
        loading.load_rows(warehouse, table, df, call.now)
    return warehouse.read(loading.refused_rows(table))


def _backup(call: Call) -> DataFrame:
    backups.back_up(call.warehouse, call.options.folder, call.now)
    backup_states = backups.list_backups(call.spark, call.options.folder)
    return create_parameter_df(
        call.spark, backup_states.items(), "backup string, state string"
    )


def _restore(call: Call) -> DataFrame:
    options = call.options
    target = Warehouse(call.spark, options.warehouse, buckets=options.buckets)
    backups.restore(target, options.backup, options.form, options.database)
    return views.object_sizes(call.spark, options.database)


def _migrate(call: Call) -> DataFrame:
    options = call.options
    target = Warehouse(call.spark, options.target, buckets=options.buckets)
    backups.migrate(call.warehouse, options.folder, target, call.now, options.database)
    return views.object_sizes(call.spark, options.database)


def _truncate(call: Call) -> None:
    call.warehouse.truncate(TABLES[call.options.name])


def _compare(call: Call) -> DataFrame:
    other = Warehouse(call.spark, call.options.other, start_from=call.options.other)
    return reconcile(
        integrity.stored_tables(call.warehouse), integrity.stored_tables(other)
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "needs a UTC offset, as in 2024-06-17T08:00+07:00"
        )
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, uses_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=handler)
        sub.add_argument(
            "--output",
            help="new folder for the whole result as Parquet; without it, rows are shown",
        )
        sub.add_argument(
            "--show", type=int, default=20, help="number of rows to show (default: 20)"
        )
        sub.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="market date (default: latest bar date)",
        )
        if uses_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="root folder of the warehouse"
            )
            sub.add_argument(
                "--start-from",
                help="folder of exports that stand in for tables not yet written",
            )
            sub.add_argument(
                "--now", type=_instant, help="time stamped on rows, with its UTC offset"
            )
            sub.add_argument(
                "--database",
                default="default",
                help="where the tables and views are published",
            )
            sub.add_argument(
                "--buckets",
                type=int,
                default=DEFAULT_BUCKETS,
                help="symbol buckets of a new warehouse",
            )
        return sub

    job = add_command("job", _job, "run one job, or a whole run of them")
    job.add_argument("name", choices=JOBS, metavar="NAME", help=", ".join(JOBS))
    job.add_argument("--landing", help="folder of landed responses")
    job.add_argument("--load-from", help="init_warehouse: folder of exports to load")
    job.add_argument(
        "--reset",
        action="store_true",
        help="init_warehouse: recreate existing tables too",
    )
    job.add_argument(
        "--rate-sectors",
        action="store_true",
        help="reward sectors by the stored sector rotation",
    )
    job.add_argument(
        "--equity",
        type=float,
        default=Account.equity,
        help="equity that positions are sized for",
    )
    job.add_argument(
        "--risk-share",
        type=float,
        default=Account.risk_share,
        help="share of equity risked per plan",
    )
    job.add_argument(
        "--exclude",
        nargs="*",
        default=(),
        help="symbols to leave out of breadth or of the picks",
    )
    job.add_argument(
        "--as-written",
        action="store_true",
        help="reproduce the legacy reward or breadth figures",
    )
    job.add_argument(
        "--macd-beta",
        action="store_true",
        help="keep MACD and beta current, and score the measured beta",
    )
    job.add_argument(
        "--cleaned-trades",
        action="store_true",
        help="retune_weights: learn from the cleaned trade log",
    )
    job.add_argument(
        "--derived",
        action="store_true",
        help="check_constraints: check the derived tables too",
    )
    job.add_argument(
        "--document-files",
        help="folder of company documents that landed as one file each",
    )
    job.add_argument(
        "--holdout-from",
        type=date.fromisoformat,
        help="first week that a model does not train on",
    )

    stream = add_command("stream", _stream, "run a streaming job on landed files")
    stream.add_argument(
        "name", choices=STREAMS, metavar="NAME", help=", ".join(STREAMS)
    )
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder <table>.parquet per input",
    )
    stream.add_argument(
        "--every", help="interval such as '1 minute'; without it, stop once caught up"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )

    query = add_command("query", _query, "run a ready-made query", uses_warehouse=False)
    query.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help=", ".join(sorted(get_named_queries())),
    )
    query.add_argument(
        "--data", required=True, help="folder of exports, or the root of a warehouse"
    )

    add_command(
        "sql", _sql, "run Spark SQL over the warehouse's tables and views"
    ).add_argument("statement")

    browse_parser = add_command("browse", _browse, "list a table or view, newest first")
    browse_parser.add_argument("name", metavar="TABLE")
    browse_parser.add_argument("--symbol", help="list this symbol only")

    load = add_command(
        "load",
        _load,
        "check and upsert Parquet files, such as trades, plans or settings",
    )
    load.add_argument("name", choices=TABLES, metavar="TABLE")
    load.add_argument(
        "path", help="trades with a source_id in place of their id are given one"
    )

    add_command("backup", _backup, "back up all tables in both forms").add_argument(
        "folder", help="folder of backups"
    )

    restore = add_command(
        "restore", _restore, "replace the warehouse's content with a backup"
    )
    restore.add_argument("backup", help="one backup's own folder")
    restore.add_argument("--form", choices=backups.FORMS, default="compressed")

    migrate = add_command(
        "migrate", _migrate, "move the warehouse elsewhere through a new backup"
    )
    migrate.add_argument("folder", help="folder of backups")
    migrate.add_argument("target", help="root folder of the new warehouse")

    add_command("truncate", _truncate, "empty a table").add_argument(
        "name", choices=TABLES, metavar="TABLE"
    )

    compare = add_command(
        "compare", _compare, "compare the warehouse with a copy of it"
    )
    compare.add_argument(
        "other", help="root of the other warehouse, or a folder of exports"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.run(
        Call(SparkSession.getActiveSession() or build_session(), options)
    )
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
