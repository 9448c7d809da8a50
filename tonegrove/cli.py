"""CLI entry point: `python -m tonegrove JOB --data DIR [--out DIR] [--set NAME=VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from tonegrove.kernels.decoders import decode_compressed, decode_wave
from tonegrove.kernels.sound import Analysis
from tonegrove.plans import (
    archive,
    corpus,
    end_to_end,
    extraction,
    feature_store,
    feature_tables,
    listener_recommendations,
    listener_store,
    model_reports,
    onboarding,
    play_history,
    track_recommendations,
    training,
)
from tonegrove.session import build_session
from tonegrove.sources.documents import Collection
from tonegrove.sources.topics import Topic
from tonegrove.sources.workspace import Workspace
from tonegrove.streaming import activity, catalog, listeners, service

_JOB_MODULES = (
    corpus,
    extraction,
    archive,
    feature_tables,
    feature_store,
    training,
    model_reports,
    track_recommendations,
    listener_recommendations,
    play_history,
    listener_store,
    onboarding,
    end_to_end,
    activity,
    listeners,
    catalog,
    service,
)

# A job is any public function whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

DECODERS = {"wave": decode_wave, "compressed": decode_compressed}


def _options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    keyword_only = (param for param in parameters if param.kind is param.KEYWORD_ONLY)
    return {
        option.name: option
        for option in keyword_only
        if "DataFrame" not in option.annotation
    }


def _parse_option_value(option: inspect.Parameter, text: str) -> Any:
    match option.annotation.removesuffix(" | None"):
        case "str" | "SongStyle":
            return text
        case "Decoder":
            return DECODERS[text]
        case "Topic":
            return Topic(**json.loads(text)) if text.startswith("{") else Topic(text)
        case "Collection":
            return Collection(**json.loads(text))
        case "Analysis":
            config = json.loads(text)
            return Analysis(decoder=DECODERS[config.pop("decoder", "wave")], **config)
        case _:
            return json.loads(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonegrove", description="Run one job.")
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument("--data", required=True, help="the folder of input tables")
        command.add_argument(
            "--out", help="the folder of output tables; may be the same"
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit has not set one"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"an option of this job, as text or JSON: {', '.join(_options(job)) or 'none'}",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it takes no `out_dir`, `--out` saves its result as a table named after it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        try:
            options[name] = _parse_option_value(_options(job)[name], text)
        except (KeyError, TypeError, ValueError) as error:
            parser.error(f"{args.job} cannot take {name}={text}: {error!r}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonegrove").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, args.out, **options)
    else:
        result = job(spark, args.data, **options)
        if args.out:
            result = Workspace(spark, args.data, args.out).save(args.job, result)
    if args.show:
        result.show(args.show, truncate=60)
