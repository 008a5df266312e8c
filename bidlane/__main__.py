"""Run one job by name: `python -m bidlane JOB DATA_DIR [--output-dir DIR] [--result DIR]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from bidlane import plans
from bidlane.models.tasks import LARGE_LEARNERS
from bidlane.plans.studies import BOOSTING_PROGRESS
from bidlane.session import create_session

_JOB_PARAMETERS = (["spark", "data_dir"], ["spark", "landing_dir"])


def find_jobs() -> dict[str, Callable]:
    """Return the `bidlane.plans` functions that take a session and a data or landing directory, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, "bidlane.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _get_parameter_names(function)[:2] in _JOB_PARAMETERS
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    if options.get("learners") and options.get("output_dir"):
        checkpoint_dir = f"{options['output_dir']}/{BOOSTING_PROGRESS}"
        options["learners"] = {
            name: learner.resumable(checkpoint_dir)
            for name, learner in options["learners"].items()
        }
    logging.basicConfig()
    logging.getLogger("bidlane").setLevel(logging.INFO)
    result_df = job(create_session(), **options)
    if result_df is not None and result_dir:
        result_df.write.parquet(result_dir)
    elif result_df is not None:
        result_df.show(truncate=False)


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bidlane", description="Freight order and offer analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--result",
            help="write the result to this new folder instead of showing its first rows",
        )
        parameters = inspect.signature(job).parameters
        if "landing_dir" in parameters:
            command.add_argument(
                "landing_dir",
                help="the folder with the CSV files, below offers/ and orders/",
            )
            command.add_argument(
                "--lookup-dir",
                required=True,
                help="the folder of the zones, places and holidays",
            )
            command.add_argument(
                "--late-days",
                type=int,
                help="skip dated folders so much older than the newest",
            )
        else:
            command.add_argument("data_dir", help="the folder of the input tables")
        if "infer_times" in parameters:
            command.add_argument(
                "--infer-times",
                action="store_true",
                help="settle each file's time formats by vote",
            )
        if "output_dir" in parameters:
            required = parameters["output_dir"].default is not None
            command.add_argument(
                "--output-dir",
                required=required,
                help="the folder of the stored tables and models",
            )
        if "learners" in parameters:
            learner_kwargs = {
                "dest": "learners",
                "action": "store_const",
                "const": LARGE_LEARNERS,
            }
            command.add_argument(
                "--large-models",
                help="fit many more and deeper trees",
                **learner_kwargs,
            )
        if "refit" in parameters:
            refit_kwargs = {
                "action": argparse.BooleanOptionalAction,
                "default": parameters["refit"].default,
            }
            command.add_argument(
                "--refit",
                help="fit a new model in place of the saved one",
                **refit_kwargs,
            )
        if "cutoff" in parameters:
            cutoff_kwargs = {
                "type": datetime.fromisoformat,
                "default": parameters["cutoff"].default,
            }
            command.add_argument(
                "--cutoff",
                help="the time from which orders count as new",
                **cutoff_kwargs,
            )
        if "legacy" in parameters:
            command.add_argument(
                "--legacy", action="store_true", help="use the older definitions"
            )
    return parser


if __name__ == "__main__":
    main()
