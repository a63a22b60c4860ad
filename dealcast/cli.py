"""Command-line interface with one subcommand per job. Cluster settings come from spark-submit."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dealcast.errors import InputError
from dealcast.matching.edit_join import CUTOFF
from dealcast.plans import deal_workbook, ingest, scoring, training_set
from dealcast.plans.inputs import (
    RawInputs,
    read_deals,
    read_registry,
    read_rows_to_validate,
    read_training_rows,
)
from dealcast.plans.label_table import LabelTable
from dealcast.plans.org_numbers import write_deals_with_numbers
from dealcast.plans.ranking import LEARNERS, RankingJob, backtest
from dealcast.plans.stages import STAGES, LeadRun
from dealcast.queries import (
    cleaning,
    evaluation,
    files,
    names,
    panels,
    streams,
    training,
)
from dealcast.schema import OUTREACH_CAPACITY, SPLIT_YEAR
from dealcast.sources import csv_tables
from dealcast.sources.deal_exports import SUFFIXES
from dealcast.sources.folders import read_files
from dealcast.sources.store import StoredTable
from dealcast.sources.tables import read_table
from dealcast.streaming import boards, deals, scores
from dealcast.streaming.feed import Feed

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (files, cleaning, names, panels, training, evaluation, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "folder with the standard tables as <name>.parquet",
    },
    "--input": {"required": True, "help": "folder to read or to follow"},
    "--output": {"required": True, "help": "where the job keeps its results"},
    "--deals": {"required": True, "help": "deal table"},
    "--companies": {"required": True, "help": "wide company table"},
    "--board-changes": {"required": True, "help": "table of board appointments"},
    "--company-files": {"required": True, "help": "folder of company workbooks"},
    "--registry": {"required": True, "help": "registry table, or its CSV download"},
    "--training-set": {"required": True, "help": "training table, or its CSV export"},
    "--saved-model": {"required": True, "help": "output of save-model"},
    "--save": {"help": "store the whole result here instead of showing its first rows"},
    "--csv": {"help": "also export the result here as CSV"},
    "--suffixes": {
        "nargs": "+",
        "choices": SUFFIXES,
        "default": SUFFIXES,
        "help": "files to take",
    },
    "--model": {"choices": list(LEARNERS), "default": "forest"},
    "--capacity": {
        "type": _positive,
        "default": OUTREACH_CAPACITY,
        "help": "leads to deliver",
    },
    "--split-year": {
        "type": int,
        "default": SPLIT_YEAR,
        "help": "first year not trained on",
    },
    "--years": {"type": int, "nargs": "+", "default": training.BACKTEST_YEARS},
    "--stage": {
        "choices": STAGES,
        "help": "run just this stage, even if it is up to date",
    },
    "--cutoff": {"type": int, "choices": range(CUTOFF, 101), "default": CUTOFF},
    "--by-company": {
        "action": "store_true",
        "help": "keep each company within one fold",
    },
    "--earliest-deal": {
        "action": "store_true",
        "help": "label by date, not by order in the list",
    },
    "--rebuild": {"action": "store_true", "help": "forget the deals merged earlier"},
    "--files-per-batch": {
        "type": _positive,
        "help": "take a backlog in steps of this many files",
    },
    "--interval": {
        "help": "keep running and look for new files this often, e.g. '5 minutes'"
    },
}
_FEED_OPTIONS = ("--input", "--output", "--files-per-batch", "--interval")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register a subcommand with the given `_OPTIONS`. A trailing '?' marks one as optional."""

    def register(function: Command) -> Command:
        _COMMANDS[function] = options
        return function

    return register


def _export_csv(df: DataFrame, args: Namespace) -> None:
    if args.csv and not df.isEmpty():
        log.info("Exported to %s", csv_tables.write_csv(df, args.csv))


@_register_command("--input", "--output", "--suffixes", "--csv")
def combine_deals(spark: SparkSession, args: Namespace) -> None:
    """Combine a folder of deal exports into one table."""
    _export_csv(
        ingest.combine_deals(read_files(spark, args.input), args.output, args.suffixes),
        args,
    )


@_register_command("--input", "--output")
def import_companies(spark: SparkSession, args: Namespace) -> None:
    """Import company workbooks into the `companies` and `board_changes` tables."""
    output_paths = (f"{args.output}/companies", f"{args.output}/board_changes")
    ingest.import_companies(read_files(spark, args.input), *output_paths)


@_register_command("--deals", "--registry", "--output", "--csv")
def attach_org_numbers(spark: SparkSession, args: Namespace) -> None:
    """Add the registry's organisation number to every deal."""
    registry = read_registry(spark, args.registry)
    _export_csv(
        write_deals_with_numbers(read_deals(spark, args.deals), registry, args.output),
        args,
    )


@_register_command("--input", "--registry", "--output")
def deliver_workbook(spark: SparkSession, args: Namespace) -> None:
    """Enrich a folder of deal workbooks with organisation numbers and export them for analysts."""
    registry = read_registry(spark, args.registry)
    deal_workbook.export_deal_workbooks(
        read_files(spark, args.input), registry, args.output
    )


@_register_command("--input", "--company-files", "--output", "--suffixes", "--csv")
def build_from_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Build the training set from folders of deal exports and company workbooks."""
    paths = (args.input, args.company_files, None, args.output)
    training_df = LeadRun(spark, *paths, suffixes=args.suffixes).training_set()
    _export_csv(csv_tables.training_text(training_df), args)


@_register_command(
    *("--companies", "--deals", "--board-changes", "--output"),
    *("--csv", "--cutoff", "--earliest-deal"),
)
def build_training_set(spark: SparkSession, args: Namespace) -> None:
    """Build the labelled company-year training set."""
    inputs = RawInputs.read(spark, args.companies, args.deals, args.board_changes)
    label_rule = training_set.LabelRule(args.cutoff, args.earliest_deal)
    training_df = training_set.build_training_set(inputs, args.output, label_rule)
    _export_csv(csv_tables.training_text(training_df), args)


@_register_command("--training-set", "--output")
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the training set and quarantine invalid rows."""
    training_df = read_rows_to_validate(spark, args.training_set)
    training_set.quarantine_broken_rows(training_df, args.output)


def _build_ranking_job(spark: SparkSession, args: Namespace) -> RankingJob:
    settings = args.output, args.capacity, args.split_year
    return RankingJob.from_path(spark, args.training_set, *settings)


@_register_command(
    "--training-set", "--output", "--model", "--capacity", "--split-year"
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train on past years, evaluate on later ones and write the ranked leads."""
    _build_ranking_job(spark, args).run(args.model)


@_register_command(
    "--training-set", "--output", "--capacity", "--split-year", "--by-company"
)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Tune boosted-tree hyperparameters, then evaluate the best model and write its leads."""
    _build_ranking_job(spark, args).run_tuned(by_company=args.by_company)


@_register_command("--training-set", "--output", "--model", "--years")
def backtest_years(spark: SparkSession, args: Namespace) -> None:
    """Score each year with a model trained only on earlier years."""
    training_df = read_training_rows(spark, args.training_set)
    scored_df = backtest(training_df, args.years, LEARNERS[args.model])
    StoredTable(spark, args.output).replace(scored_df)


@_register_command("--training-set", "--output", "--model", "--split-year")
def save_model(spark: SparkSession, args: Namespace) -> None:
    """Train a model and save it for scoring."""
    training_df = read_training_rows(spark, args.training_set)
    if not scoring.train_and_save(
        training_df, args.output, LEARNERS[args.model], args.split_year
    ):
        raise InputError("Training needs rows both with and without a deal.")


@_register_command("--saved-model", "--companies", "--board-changes", "--output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score every company's latest accounts with a saved model."""
    companies = read_table(spark, args.companies, "companies")
    board_changes = read_table(spark, args.board_changes, "board changes")
    scoring.score_companies(companies, board_changes, args.saved_model, args.output)


@_register_command(
    "--saved-model", "--companies", "--deals", "--board-changes", "--output"
)
def rank_prospects(spark: SparkSession, args: Namespace) -> None:
    """Use a saved model to rank all companies not acquired in a known deal."""
    paths = {
        "companies": args.companies,
        "deals": args.deals,
        "board changes": args.board_changes,
    }
    inputs = RawInputs(*(read_table(spark, path, name) for name, path in paths.items()))
    scoring.rank_open_prospects(inputs, args.saved_model, args.output)


@_register_command("--deals", "--companies", "--registry", "--output", "--rebuild")
def update_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge deals into the stored label table, creating it on the first call."""
    table = LabelTable(args.output, read_table(spark, args.companies, "companies"))
    if args.rebuild or not table.exists():
        table.rebuild(
            read_deals(spark, args.deals), read_registry(spark, args.registry)
        )
    else:
        log.info(
            "%d labels changed", table.merge(read_deals(spark, args.deals)).count()
        )


@_register_command(
    *("--input", "--company-files?", "--companies?", "--board-changes?", "--output"),
    *("--stage", "--model", "--capacity", "--suffixes"),
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run all stages from deal exports to leads, resuming at the first unfinished one."""
    table_paths = args.companies, args.board_changes
    if any(table_paths) if args.company_files else not all(table_paths):
        raise InputError(
            "Give either --company-files, or --companies and --board-changes."
        )
    paths = (
        args.input,
        args.company_files or args.companies,
        args.board_changes,
        args.output,
    )
    pipeline = LeadRun(spark, *paths, args.model, args.capacity, args.suffixes)
    if args.stage:
        pipeline.run_stage(args.stage)
    else:
        pipeline.run_all()


def _build_feed(spark: SparkSession, args: Namespace) -> Feed:
    return Feed(spark, args.input, args.files_per_batch, args.interval)


@_register_command(*_FEED_OPTIONS)
def follow_deal_files(spark: SparkSession, args: Namespace) -> None:
    """Append deals from new export files."""
    deals.ingest_deal_files(_build_feed(spark, args), args.output)


@_register_command(*_FEED_OPTIONS, "--registry")
def follow_org_numbers(spark: SparkSession, args: Namespace) -> None:
    """Append incoming deals with their organisation numbers."""
    deals.append_deals_with_org_numbers(
        _build_feed(spark, args), read_registry(spark, args.registry), args.output
    )


@_register_command(*_FEED_OPTIONS, "--registry")
def follow_first_deals(spark: SparkSession, args: Namespace) -> None:
    """Upsert each registry unit's first deal as new deals arrive."""
    deals.upsert_first_deals(
        _build_feed(spark, args), read_registry(spark, args.registry), args.output
    )


@_register_command(*_FEED_OPTIONS, "--companies")
def follow_target_matches(spark: SparkSession, args: Namespace) -> None:
    """Match previously unseen target names in incoming deals to companies."""
    companies = read_table(spark, args.companies, "companies")
    deals.upsert_target_matches(_build_feed(spark, args), companies, args.output)


@_register_command(*_FEED_OPTIONS)
def follow_board_counts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update board appointment counts per company and year."""
    boards.follow_board_counts(_build_feed(spark, args), args.output)


@_register_command(*_FEED_OPTIONS, "--saved-model", "--split-year")
def follow_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming company-years with a saved model."""
    scores.append_scores(
        _build_feed(spark, args), args.saved_model, args.output, args.split_year
    )


@_register_command(*_FEED_OPTIONS, "--capacity")
def follow_top_leads(spark: SparkSession, args: Namespace) -> None:
    """Update each model's top leads as scores arrive."""
    scores.update_top_leads(_build_feed(spark, args), args.output, args.capacity)


@_register_command("name", "--data", "--save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder."""
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        StoredTable(spark, args.save).replace(result)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealcast", description=__doc__)
    subcommands = parser.add_subparsers(metavar="COMMAND", required=True)
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            flag = option.removesuffix("?")
            overrides = {"required": False} if option.endswith("?") else {}
            subparser.add_argument(flag, **_OPTIONS[flag] | overrides)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On `InputError`, log a one-line message and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dealcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.appName(f"dealcast {args.command.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    try:
        args.command(spark, args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0
