"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame

from reelrank.plans import (
    assessment,
    curation,
    delivery,
    experiments,
    loading,
    quality,
    reports,
    serving,
    splitting,
    training,
)
from reelrank.session import build_session
from reelrank.sources.tables import Output
from reelrank.streaming import ingest, monitoring, searches, upserts

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    loading,
    delivery,
    quality,
    curation,
    splitting,
    reports,
    training,
    experiments,
    serving,
    assessment,
)
_STREAMING_MODULES = (ingest, upserts, monitoring, searches)


def jobs(
    modules: Sequence[ModuleType] = (*_BATCH_MODULES, *_STREAMING_MODULES)
) -> dict[str, Job]:
    """Return all jobs by name. A job is a public function whose first two parameters are ``spark, data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` assignments, or ``name.field=value`` for dataclass fields, into keyword arguments.

    Values are parsed as JSON, falling back to plain strings.
    """
    parameters = inspect.signature(job).parameters
    defaults = {
        name: param.default
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }
    options: dict[str, object] = {}
    for assignment in assignments:
        key, separator, raw_value = assignment.partition("=")
        name, _, field = key.partition(".")
        if (
            not separator
            or name not in defaults
            or bool(field) != is_dataclass(defaults[name])
        ):
            raise ValueError(
                f"Cannot set {assignment!r}; the options and their defaults are {defaults}"
            )
        if field and not hasattr(defaults[name], field):
            raise ValueError(
                f"Cannot set {assignment!r}; {name} defaults to {defaults[name]}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = (
            replace(options.get(name, defaults[name]), **{field: value})
            if field
            else value
        )
    return options


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, Job] | None = None
) -> None:
    known = known or jobs()
    jobs_help = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in known.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelrank",
        epilog=f"jobs:\n{jobs_help.replace('%', '%%')}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=known, metavar="job")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the folder for tables, models and checkpoints"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--snapshot",
        action="store_true",
        help="also store a writing job's result, as <job>_result",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of the result",
    )
    args = parser.parse_args(argv)

    job = known[args.job]
    try:
        options = parse_job_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"reelrank {args.job}")
    output = Output(spark, args.output)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, output.folder, **options)
        if args.snapshot:
            result = output.store(result, f"{args.job}_result")
    else:
        result = output.store(job(spark, args.data, **options), args.job)
    if args.show:
        result.show(args.show, truncate=False)
