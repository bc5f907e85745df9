"""Command-line interface with one subcommand per batch job, plus ``stream`` for the streaming jobs."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from growthmill.plans import DEFAULT_SEED
from growthmill.plans.acquisition import report as acquisition
from growthmill.plans.billing import report as billing
from growthmill.plans.experiment import decision
from growthmill.plans.experiment import report as experiment
from growthmill.plans.listings import report as listings
from growthmill.plans.listings import strict_load
from growthmill.plans.ltv import report as ltv
from growthmill.plans.quality import report as quality
from growthmill.plans.store import migration
from growthmill.plans.store import report as store
from growthmill.plans.subscriptions import loading, recurring
from growthmill.plans.subscriptions import report as subscriptions
from growthmill.plans.titles import report as titles
from growthmill.session import build_session
from growthmill.sources.reports import get_run_date
from growthmill.streaming import jobs as live

JOBS: dict[str, tuple[Callable[..., DataFrame], str]] = {
    "acquisition": (
        acquisition.run,
        "audit installs, cards and spend, and report conversion, cost and return",
    ),
    "billing": (
        billing.run,
        "price every click and roll the revenue up to root categories",
    ),
    "subscriptions": (
        subscriptions.run,
        "write the payment funnel and one summary per user",
    ),
    "recurring-revenue": (
        recurring.run,
        "write each subscriber's MRR and explain every month's change",
    ),
    "load-events": (
        loading.run,
        "load new CSV deliveries of billing events into a monthly table",
    ),
    "ltv": (ltv.run, "compute and forecast the lifetime value of monthly cohorts"),
    "experiment": (
        experiment.run,
        "profile an A/B export and test whether its arms differ",
    ),
    "campaign-decision": (
        decision.run,
        "decide whether the adverts worked and whether they pay",
    ),
    "quality": (quality.run, "run every data-quality audit"),
    "clean-listings": (listings.run, "clean a CSV of scraped rentals"),
    "load-listings": (
        strict_load.run,
        "load each city's CSV delivery of rentals whole or not at all",
    ),
    "clean-titles": (titles.run_cleaning, "clean a CSV of films and series"),
    "explore-titles": (
        titles.run_exploration,
        "write the tables behind the charts of the cleaned titles",
    ),
    "store-sales": (store.run, "write the music store's standard reports"),
    "store-migration": (
        migration.run,
        "store the music store's tables and migrate their schema",
    ),
    "stream": (
        live.run,
        "start or resume a live job on tables that keep receiving files",
    ),
}

# Maps each job parameter to its CLI option. Options with no default here fall back to the job's own default.
OPTIONS = {
    "job": ("--job", {"required": True, "choices": sorted(live.LIVE_JOBS)}),
    "input_dir": (
        "--input",
        {"required": True, "help": "folder that holds the input tables"},
    ),
    "input_csv": ("--input", {"required": True, "help": "CSV file or folder"}),
    "corrections": (
        "--corrections",
        {"required": True, "help": "Parquet table of editors' corrections"},
    ),
    "output_dir": (
        "--output",
        {"required": True, "help": "folder for the results; give it again to resume"},
    ),
    "today": (
        "--today",
        {
            "type": dt.date.fromisoformat,
            "help": "YYYY-MM-DD; by default the day the run began",
        },
    ),
    "last_month": (
        "--last-month",
        {"type": dt.date.fromisoformat, "required": True, "help": "any day of it"},
    ),
    "revenue_per_conversion": ("--revenue-per-conversion", {"type": float}),
    "cost_per_advert": ("--cost-per-advert", {"type": float}),
    "seed": ("--seed", {"type": int, "default": DEFAULT_SEED}),
    "multiline": (
        "--single-line",
        {
            "action": "store_false",
            "help": "no value holds a line break; split big files",
        },
    ),
    "genre": ("--genre", {"help": "the genre whose buyers are listed"}),
    "stop_words": (
        "--stop-words",
        {"nargs": "*", "help": "words to leave out of word counts"},
    ),
    "files_per_batch": ("--files-per-batch", {"type": int}),
    "every": (
        "--every",
        {"help": "keep running, with a batch this often, such as '1 minute'"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand's options from its job's signature."""
    parser = argparse.ArgumentParser(
        prog="growthmill", description="Product and marketing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, (job, summary) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for parameter in list(inspect.signature(job).parameters)[1:]:
            flag, option_kwargs = OPTIONS[parameter]
            subparser.add_argument(flag, dest=parameter, **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its main result."""
    arguments = vars(build_parser().parse_args(argv))
    job, _ = JOBS[arguments.pop("command")]
    spark = build_session()
    if "today" in inspect.signature(job).parameters and "today" not in arguments:
        arguments["today"] = (
            get_run_date(spark, arguments["output_dir"]) or dt.date.today()
        )
    job(spark, **arguments).show(truncate=40)
