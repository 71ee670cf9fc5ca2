"""The command line: one command for each stage of the chain, and one for the ready-made jobs."""

import signal
import threading
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.deployment import Deployment
from roadpulse.functions.rules import AlertRule, AnomalyRule
from roadpulse.maintenance import archive as maintenance
from roadpulse.operators import synthesis
from roadpulse.operators.detection import Predecessor
from roadpulse.plans import catalog
from roadpulse.session import build_session
from roadpulse.sources.tables import read_table, read_tables, stream_table
from roadpulse.sources.workspace import new_work_folder
from roadpulse.streaming.runner import running

_POLL_INTERVAL_SECONDS = 0.2


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a session of its own."""
    args = parse_args(argv)
    if args.command is list_jobs:
        list_jobs()
        return
    with build_session(
        f"roadpulse {args.command_name}", args.master, dict(args.conf)
    ) as spark:
        args.command(spark, args)


def load_lists(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored model and color lists."""
    _build_deployment(spark, args).dimensions.load_lists(
        *read_tables(spark, args.data, "car_models", "car_colors")
    )


def load_cars(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored car dimension by the registry's distinct rows."""
    _build_deployment(spark, args).dimensions.load_cars(
        read_table(spark, args.data, "cars"), args.files
    )


def merge_cars(spark: SparkSession, args: Namespace) -> None:
    """Merge the registry's edits into the stored car dimension. Restart enrichment afterwards."""
    _build_deployment(spark, args).dimensions.merge_changes(
        read_table(spark, args.data, "car_changes"), args.files
    )


def generate_fleet(spark: SparkSession, args: Namespace) -> None:
    """Replace all three dimensions by the starter lists and a made-up fleet."""
    dimensions = _build_deployment(spark, args).dimensions
    dimensions.load_lists(
        synthesis.create_default_models(spark), synthesis.create_default_colors(spark)
    )
    dimensions.load_cars(
        synthesis.generate_synthetic_cars(spark, args.cars, args.seed), args.files
    )


def generate_readings(spark: SparkSession, args: Namespace) -> None:
    """Publish one made-up reading per registered car and second, beginning now."""
    deployment = _build_deployment(spark, args)
    cars = deployment.dimensions.cars()
    deployment.publish(
        synthesis.generate_synthetic_readings(
            cars, datetime.now(UTC), args.seconds, args.seed
        )
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the archived readings of registered cars on the sensor topic."""
    readings = read_table(spark, args.data, "sensor_readings")
    _build_deployment(spark, args).publish(readings, args.batch_name)


def enrich(spark: SparkSession, args: Namespace) -> None:
    """Stream the sensor topic into the enriched topic."""
    deployment = _build_deployment(spark, args)
    if args.debug:
        _run_debug_stream(spark, deployment.enrichment(debug=True), args.every)
    else:
        _run_streams(deployment, {"enrichment": deployment.enrichment()}, args.every)


def detect(spark: SparkSession, args: Namespace) -> None:
    """Stream the enriched topic into the alert and anomaly topics."""
    deployment = _with_rules(_build_deployment(spark, args), args)
    if args.debug:
        _run_debug_stream(spark, deployment.detection(debug=True), args.every)
    elif args.across_batches:
        _run_streams(deployment, deployment.detection_across_batches(), args.every)
    else:
        _run_streams(deployment, {"detection": deployment.detection()}, args.every)


def chain(spark: SparkSession, args: Namespace) -> None:
    """Load the dimensions, publish the archive, enrich and detect, one after the other."""
    _with_rules(_build_deployment(spark, args), args).run_chain(args.data, args.files)


def live(spark: SparkSession, args: Namespace) -> None:
    """Publish arriving readings, enrich and detect side by side until stopped."""
    deployment = _with_rules(_build_deployment(spark, args), args)
    _run_streams(
        deployment,
        deployment.live_streams(stream_table(spark, args.data, "sensor_readings")),
        args.every,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Stream the sensor topic into the archive, and its faulty messages into the quarantine."""
    deployment = _build_deployment(spark, args)
    _run_streams(deployment, {"archiver": deployment.archiver()}, args.every)


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Add to the archive what can be recovered from the quarantine."""
    deployment = _build_deployment(spark, args)
    _run_streams(deployment, {"salvager": deployment.salvager()}, args.every)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the archive's small files into a few large ones per date."""
    maintenance.compact(_build_deployment(spark, args).archive)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace the archive's old readings by summaries per car and minute."""
    deployment = _build_deployment(spark, args)
    maintenance.expire(deployment.archive, deployment.summaries, args.keep_days)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Take the readings of cars that have left the registry out of the archive, and print how many."""
    changes = read_table(spark, args.data, "car_changes")
    try:
        maintenance.purge_departed(
            _build_deployment(spark, args).archive, changes
        ).orderBy("ingest_date").show()
    except maintenance.ErasureIncomplete as incomplete:
        incomplete.account.orderBy("ingest_date").show()
        raise


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that compact, expire and purge have replaced. Their data is gone once you delete them."""
    deployment = _build_deployment(spark, args)
    for folder in (
        deployment.archive.unused_folders() + deployment.summaries.unused_folders()
    ):
        print(folder)


def counts(spark: SparkSession, args: Namespace) -> None:
    """Print how many messages each topic holds for the first registered cars."""
    _build_deployment(spark, args).counts_per_car().orderBy("car_id").show()


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job over the input tables, and write or print its result."""
    result = catalog.JOBS[args.name](
        spark, args.data, **({"folder": args.folder} if args.folder else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def list_jobs() -> None:
    """List the ready-made jobs."""
    for name in catalog.JOBS:
        print(f"{name}: {catalog.get_job_description(name)}")


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """The arguments, with the function to call as ``command``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is job and args.folder and not catalog.takes_folder(args.name):
        parser.error(f"{args.name} stores nothing, so it takes no --folder")
    return args


def _build_parser() -> ArgumentParser:
    site, data, files, seed, stream, debug, rules = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    site.add_argument(
        "--root",
        required=True,
        help="folder of the deployment's dimensions, topics and progress",
    )
    site.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep the topics on Kafka instead of in folders",
    )
    pairs = {
        "type": _key_and_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    site.add_argument(
        "--topic-option",
        **pairs,
        help="for Spark's Kafka connector or file source; may be repeated",
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    files.add_argument(
        "--files", type=int, default=1, help="number of files for the car dimension"
    )
    seed.add_argument(
        "--seed", type=int, default=0, help="the same seed gives the same values"
    )
    stream.add_argument(
        "--every", help='keep polling, e.g. "5 seconds"; by default, catch up and stop'
    )
    debug.add_argument(
        "--debug", action="store_true", help="print rows instead of publishing them"
    )
    for setting in fields(AlertRule) + fields(AnomalyRule):
        flag = f"--{setting.name.replace('_', '-')}"
        rules.add_argument(
            flag,
            type=setting.type,
            default=setting.default,
            help="default: %(default)s",
        )
    rules.add_argument(
        "--predecessor",
        choices=[choice.value for choice in Predecessor],
        default=Predecessor.FLEET_ORDER.value,
        help="which window a window is compared with",
    )

    parser = ArgumentParser(prog="roadpulse", description="Vehicle telemetry on Spark.")
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument("--conf", **pairs, help="a Spark setting; may be repeated")
    commands = parser.add_subparsers(
        dest="command_name", metavar="COMMAND", required=True
    )

    def add(command: Callable[..., None], *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(load_lists, site, data)
    add(load_cars, site, data, files)
    add(merge_cars, site, data, files)
    add(generate_fleet, site, seed, files).add_argument("--cars", type=int, default=20)
    add(generate_readings, site, seed).add_argument("--seconds", type=int, default=3)
    add(publish, site, data).add_argument(
        "--batch-name", help="publishing under this name again adds nothing"
    )
    add(enrich, site, stream, debug)
    add(detect, site, stream, debug, rules).add_argument(
        "--across-batches",
        action="store_true",
        help="keep each car's windows open until they are final",
    )
    add(chain, site, data, files, rules)
    add(live, site, data, rules).add_argument(
        "--every", default="1 second", help="how often the streams poll"
    )
    add(archive, site, stream)
    add(salvage, site, stream)
    add(compact, site)
    add(expire, site).add_argument("--keep-days", type=int, default=3)
    add(purge, site, data)
    add(unused_folders, site)
    add(counts, site)
    run_job = add(job, data)
    run_job.add_argument(
        "name", choices=list(catalog.JOBS), metavar="NAME", help="see list-jobs"
    )
    run_job.add_argument(
        "--folder",
        help="where the job keeps its tables and progress; name it again to resume",
    )
    run_job.add_argument("--output", help="new folder for the result as Parquet")
    add(list_jobs)
    return parser


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    return Deployment(spark, args.root, args.kafka, dict(args.topic_option))


def _with_rules(deployment: Deployment, args: Namespace) -> Deployment:
    alert_rule, anomaly_rule = (
        rule(**{setting.name: getattr(args, setting.name) for setting in fields(rule)})
        for rule in (AlertRule, AnomalyRule)
    )
    predecessor = Predecessor(args.predecessor)
    return replace(
        deployment,
        alert_rule=alert_rule,
        anomaly_rule=anomaly_rule,
        predecessor=predecessor,
    )


def _run_streams(
    deployment: Deployment, writers: Mapping[str, DataStreamWriter], every: str | None
) -> None:
    with deployment.side_by_side(writers, every) as queries:
        _await_termination(queries)


def _run_debug_stream(
    spark: SparkSession, writer: DataStreamWriter, every: str | None
) -> None:
    """A debug run publishes nothing, so it must not move the real stream's progress."""
    with running(spark, writer, new_work_folder(spark, "debug"), every) as query:
        _await_termination([query])


def _await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all streams have ended or the process is told to stop. The first failure is raised."""
    with _trap_shutdown_signals() as stop:
        is_running = True
        while is_running and not stop.is_set():
            time.sleep(_POLL_INTERVAL_SECONDS)
            is_running = any(query.isActive for query in queries)
            for query in queries:
                if failure := query.exception():
                    raise failure


@contextmanager
def _trap_shutdown_signals() -> Iterator[threading.Event]:
    """An event that Ctrl-C and SIGTERM set instead of ending the process."""
    stop = threading.Event()
    earlier = {
        number: signal.signal(number, lambda *_: stop.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)
