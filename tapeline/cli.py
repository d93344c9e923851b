"""Price-tick analytics on Spark: run a built-in job or a component of the streaming service."""

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyspark
from pyspark.sql import SparkSession

from tapeline.functions.clock import to_ntz_timestamps
from tapeline.operators.revisions import DASHBOARD_ROWS
from tapeline.plans import get_all_jobs, writes_tables
from tapeline.session import get_stream_defaults
from tapeline.sources.tables import read_table, stream_table
from tapeline.sources.topics import kafka_package
from tapeline.storage import Folder
from tapeline.streaming.group import (
    CONSOLE_ROWS,
    AVAILABLE_NOW,
    StreamGroup,
    processing_time_trigger,
)
from tapeline.streaming.producer import start_producer
from tapeline.streaming.service import BROKER_SETTING, Service

Command = Callable[[argparse.Namespace], None]


def list_jobs(args: argparse.Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job in sorted(get_all_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def run_job(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = get_all_jobs().get(args.job)
    if job is None:
        raise SystemExit(f"there is no job {args.job!r}; `tapeline jobs` lists them")
    if args.output and not writes_tables(job):
        raise SystemExit(
            f"{args.job} keeps no tables of its own; use --save to store its result"
        )
    job_kwargs = {"output_dir": args.output} if args.output else {}
    result_df = job(_create_session(args), args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(CONSOLE_ROWS, truncate=False)


def publish(args: argparse.Namespace) -> None:
    """Publish valid provider responses to the tick topic as they arrive."""
    service = _create_service(args)
    spark = service.folder.spark
    responses_df = stream_table(spark, args.data, "quote_responses")
    watchlists_df = (
        None if args.all_symbols else read_table(spark, args.data, "watchlists")
    )
    with _run_streams_until_stopped(service, "producer_progress", args) as streams:
        outcomes = start_producer(
            streams, responses_df, service.tick_topic(), watchlists_df
        )
    print(json.dumps(outcomes, sort_keys=True))


def live(args: argparse.Namespace) -> None:
    """Run moving averages, spike alerts, stored metrics and top movers on the tick topic."""
    service = _create_service(args)
    with _run_streams_until_stopped(service, "progress", args) as streams:
        service.start(
            streams,
            args.start,
            publish_metrics=args.publish_metrics,
            whole_boards=args.whole_boards,
            console=args.console,
        )


def summary(args: argparse.Namespace) -> None:
    """Print the mean, count and range of tick prices per symbol and 30-second window."""
    service = _create_service(args)
    with _run_streams_until_stopped(service, "summary_progress", args) as streams:
        service.start_summary(streams, args.start)


def dashboard(args: argparse.Namespace) -> None:
    """Print the latest windows from the metrics table."""
    latest_df = to_ntz_timestamps(_create_service(args).dashboard(args.all_revisions))
    if args.json:
        print(
            json.dumps(
                {"data": [json.loads(row) for row in latest_df.toJSON().collect()]}
            )
        )
    else:
        latest_df.show(DASHBOARD_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tapeline").setLevel(logging.INFO)
    args.command(args)


def _parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    session_parser.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of the input tables")

    service_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    service_parser.add_argument(
        "--folder", required=True, help="shared folder for tables and progress"
    )

    stream_parser = argparse.ArgumentParser(add_help=False, parents=[service_parser])
    trigger_group = stream_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval", type=float, default=0, help="seconds between batches"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="catch up with the input, then end"
    )

    consumer_parser = argparse.ArgumentParser(add_help=False)
    consumer_parser.add_argument(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where to join the topic if no progress is saved",
    )

    parser = argparse.ArgumentParser(prog="tapeline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", list_jobs)

    command_parser = add_command("run", run_job, session_parser, data_parser)
    command_parser.add_argument("job")
    command_parser.add_argument(
        "--output", help="folder for the job's own tables and saved progress"
    )
    command_parser.add_argument(
        "--save", help="new Parquet folder for the result, instead of showing it"
    )

    command_parser = add_command("publish", publish, stream_parser, data_parser)
    command_parser.add_argument(
        "--all-symbols", action="store_true", help="ignore the watch lists"
    )

    command_parser = add_command("live", live, stream_parser, consumer_parser)
    command_parser.add_argument(
        "--publish-metrics", action="store_true", help="feed the metrics topic"
    )
    command_parser.add_argument(
        "--console", action="store_true", help="print each batch's first rows"
    )
    command_parser.add_argument(
        "--whole-boards",
        action="store_true",
        help="republish all moving averages and movers after each batch; state is never dropped",
    )

    add_command("summary", summary, stream_parser, consumer_parser)

    command_parser = add_command("dashboard", dashboard, service_parser)
    command_parser.add_argument(
        "--json", action="store_true", help="print JSON instead of a table"
    )
    command_parser.add_argument(
        "--all-revisions", action="store_true", help="show superseded rows too"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _create_session(args: argparse.Namespace) -> SparkSession:
    settings = dict(args.conf)
    if BROKER_SETTING in settings:
        settings.setdefault("spark.jars.packages", kafka_package(pyspark.__version__))
    return get_stream_defaults(args.master, settings)


def _create_service(args: argparse.Namespace) -> Service:
    return Service(Folder(_create_session(args), args.folder))


@contextmanager
def _run_streams_until_stopped(
    service: Service, progress: str, args: argparse.Namespace
) -> Iterator[StreamGroup]:
    """Run the streams started in the block until they finish or fail, or SIGINT/SIGTERM arrives."""
    trigger = AVAILABLE_NOW if args.once else processing_time_trigger(args.interval)
    with StreamGroup(service.folder / progress, trigger) as streams:
        previous_handlers = {
            signum: signal.signal(signum, lambda *_: streams.request_stop())
            for signum in (signal.SIGINT, signal.SIGTERM)
        }
        try:
            yield streams
            streams.wait()
        finally:
            for signum, handler in previous_handlers.items():
                signal.signal(signum, handler)
