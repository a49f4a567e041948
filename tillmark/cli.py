"""Run any job from the command line: ``python -m tillmark JOB --data FOLDER``."""

import argparse
import dataclasses
import inspect
import json
import logging
import uuid
from collections.abc import Sequence
from typing import Any

from tillmark.jobs import JOBS, Job
from tillmark.session import build_session
from tillmark.sources import files
from tillmark.sources.workspace import Workspace

# Parameters that have a dedicated command-line option and cannot be overridden with --set.
_OWN_OPTIONS = {"spark", "data_dir", "workspace", "run_id"}


def bind_settings(job: Job, overrides: dict[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments, applying overrides to its parameters and settings fields."""
    job_kwargs, known_keys = {}, set()
    for name, parameter in inspect.signature(job).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            fields = {field.name for field in dataclasses.fields(parameter.default)}
            changes = {field: overrides[field] for field in fields & overrides.keys()}
            job_kwargs[name] = dataclasses.replace(parameter.default, **changes)
            known_keys |= fields
        elif name not in _OWN_OPTIONS:
            job_kwargs[name] = overrides.get(name, parameter.default)
            known_keys.add(name)
    if unknown_keys := overrides.keys() - known_keys:
        raise ValueError(
            f"{job.__name__} takes {sorted(known_keys)}, not {sorted(unknown_keys)}"
        )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None,
    jobs: dict[str, Job] = JOBS,
    purpose: str = "Tell the merchant from the narrative of a card payment, on Spark.",
) -> None:
    """Run a job, then write its result as Parquet or show the first rows."""
    parser = _build_parser(jobs, purpose)
    options = parser.parse_args(argv)
    job = jobs[options.job]
    parameters = inspect.signature(job).parameters
    if options.home and "workspace" not in parameters:
        parser.error(f"{options.job} takes no --home")
    if options.run_id and "run_id" not in parameters:
        parser.error(f"{options.job} takes no --run-id")
    try:
        job_kwargs = bind_settings(job, dict(options.set))
    except (TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    spark = build_session(options.master)
    if options.home:
        path_hash = uuid.uuid5(
            uuid.NAMESPACE_URL, files.qualify_path(spark, options.home)
        ).hex[:12]
        namespace = options.namespace or f"tillmark_{path_hash}"
        job_kwargs["workspace"] = Workspace(
            spark, namespace, options.home, options.format
        )
    if options.run_id:
        job_kwargs["run_id"] = options.run_id
    result_df = job(spark, options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _setting(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Job], purpose: str) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(jobs[name]).splitlines()[0]}" for name in jobs
    )
    parser = argparse.ArgumentParser(
        prog="tillmark",
        description=purpose,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--home", help="the folder for what the job stores (default: a fresh one)"
    )
    parser.add_argument(
        "--namespace", help="the namespace of --home's tables (default: its own)"
    )
    parser.add_argument(
        "--format", default="parquet", help="the format of --home's tables"
    )
    parser.add_argument(
        "--run-id", help="the id that a model is saved under or loaded from"
    )
    parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job or a field of its settings; may be repeated",
    )
    return parser
