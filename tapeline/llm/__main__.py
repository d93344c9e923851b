"""Run a corpus job on a folder of tables: `python -m tapeline.llm JOB --data DATA`."""

import argparse
import inspect
from collections.abc import Sequence

from tapeline.llm import jobs
from tapeline.session import get_stream_defaults


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    parser = argparse.ArgumentParser(prog="tapeline.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs.ALL:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job, output=None)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument("--save", help="new Parquet folder for the result")
        job_parser.add_argument(
            "--master", help="Spark master; by default spark-submit decides"
        )
        if "output_dir" in inspect.signature(job).parameters:
            job_parser.add_argument(
                "--output", help="new folder for the files that the job writes"
            )

    args = parser.parse_args(argv)
    job_kwargs = {"output_dir": args.output} if args.output else {}
    result_df = args.job(get_stream_defaults(args.master), args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
