"""Run a built-in job: ``python -m foldspar <job> <data folder>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from foldspar.plans import Job, find_jobs, stores_outputs
from foldspar.session import build_session


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldspar", description="Run a job. Without one, list them all."
    )
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("job", nargs="?")
    parser.add_argument(
        "data_dir", nargs="?", help="folder of the input tables or files"
    )
    parser.add_argument(
        "--out", help="folder for what the job stores; give it again to resume"
    )
    parser.add_argument(
        "--result",
        help="new folder for the returned rows as Parquet; without it a few are shown",
    )
    parser.add_argument(
        "--set", help="a parameter of the job, such as max_size=2", **assignment_kwargs
    )
    parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = _build_parser()
    jobs = jobs or find_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job {args.job!r}; run without arguments for the list"
        )
    if args.data_dir is None:
        parser.error("the folder of the input is missing")

    job = jobs[args.job]
    options = {name: _parse_json_or_text(value) for name, value in args.set}
    keyword_params = [
        name
        for name, p in inspect.signature(job).parameters.items()
        if p.kind is p.KEYWORD_ONLY
    ]
    if unknown := sorted(options.keys() - keyword_params):
        parser.error(
            f"{args.job} has no parameter {unknown[0]!r}; it takes {', '.join(keyword_params) or 'none'}"
        )
    if stores_outputs(job):
        options["out_dir"] = args.out
    elif args.out:
        parser.error(
            f"{args.job} stores nothing of its own; use --result to keep its rows"
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foldspar").setLevel(logging.INFO)
    spark = build_session(args.master, {"spark.log.level": "WARN", **dict(args.conf)})
    result_df = job(spark, args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
