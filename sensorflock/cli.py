"""The command line: one sub-command per job, each given its input and output locations."""

import argparse
import json
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sensorflock.errors import NoTrainingData
from sensorflock.frames import run_concurrently
from sensorflock.models import Centers, ForgetfulCenters
from sensorflock.operators.clustering import ALGORITHMS, SOLVERS, Clustering
from sensorflock.operators.headed_csv import infer_column_types
from sensorflock.operators.kmeans import MAX_ITERATIONS
from sensorflock.operators.profiles import cluster_sizes
from sensorflock.plans import (
    ingest,
    live,
    publishing,
    roads,
    room_days,
    rooms,
    saved_models,
)
from sensorflock.queries.house_models import LIVE_ROOM_STATES, ROAD_STATES, ROOM_STATES
from sensorflock.queries.inputs import Query
from sensorflock.sensors import DATASETS, READINGS_TOPIC
from sensorflock.sources.csv_files import read_road_csv, read_room_csv, read_room_lines
from sensorflock.sources.tables import SCHEMAS, stream_parquet
from sensorflock.sources.text_files import read_numbered_lines, read_text, stream_text
from sensorflock.sources.topics import open_topic
from sensorflock.storage.outputs import Output
from sensorflock.storage.quarantine import REASON_COLUMN
from sensorflock.streaming.feeds import line_feed, message_feed, text_feed
from sensorflock.streaming.landing import land_dead_letters, land_readings
from sensorflock.streaming.runner import (
    BATCH_SECONDS,
    RUN_SECONDS,
    AVAILABLE_NOW,
    Schedule,
)

Tables = Mapping[str, DataFrame]
Command = Callable[[SparkSession, argparse.Namespace], Tables]

# The tables whose first rows are printed. All others are only stored.
_DISPLAY_TABLES = (
    "centers",
    "cluster_sizes",
    "mismatch_rates",
    "errors",
    "criteria",
    "preview",
    "receipts",
    "delivery",
    "rejections",
    "types",
    "result",
)
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorflock {args.name}").getOrCreate()
    try:
        tables = args.command(spark, args)
    except (NoTrainingData, argparse.ArgumentError) as error:
        parser.error(str(error))
    for name in _DISPLAY_TABLES:
        if name in tables:
            _show(name, tables[name])


def cluster_rooms(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Learn room states from a training set, and report their error on two test sets."""
    return rooms.cluster_rooms(
        _load_room_readings(spark, args),
        Output(args.output),
        _build_clustering_config(args),
        args.scaling,
    )


def cluster_roads(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Find traffic states in road readings."""
    if args.table:
        readings = spark.read.parquet(args.table)
    else:
        readings = _stage_as_parquet(
            read_road_csv(spark, args.csv, infer_types=args.infer_types)
        )
    return roads.cluster_roads(
        readings, Output(args.output), _build_clustering_config(args), args.scale
    )


def sweep_roads(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Fit traffic mixtures of several sizes, store them all, and choose one."""
    return roads.sweep_components(
        spark.read.parquet(args.table), Output(args.output), args.components
    )


def refit_rooms(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Score each day of room readings with a model retrained on the days before."""
    return room_days.refit_daily(
        _load_room_readings(spark, args),
        Output(args.output),
        ROOM_STATES,
        args.training_days,
    )


def cluster_room_days(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Cluster whole room-days by their sensor profile, and report the typical profiles."""
    return room_days.cluster_room_days(
        _load_room_readings(spark, args), Output(args.output), args.k
    )


def inspect_rooms(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Show each held-out room reading's z-scores beside its label and two models' predictions."""
    return rooms.score_with_features(
        _load_room_readings(spark, args), Output(args.output)
    )


def train_models(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Store the scaler and all three models of a room training set."""
    return {
        "models": saved_models.train_room_models(
            _load_room_readings(spark, args), Output(args.output), args.k
        )
    }


def score_saved(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Score room readings with stored models."""
    scored = saved_models.score_with_saved(
        _load_room_readings(spark, args), args.models
    )
    return {"scored": Output(args.output).write("scored", scored)}


def score_topic(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Label the messages of a topic with a model warm-started from history."""
    feed = message_feed(open_topic(args.topic, args.topic_name).subscribe(spark))
    options = {
        "decay": args.decay,
        "start": args.k,
        "schedule": _build_schedule(args),
        "watcher": _show,
    }
    return live.score_feed(
        _read_lines(spark, args.history, args), feed, args.output, **options
    )


def score_replay(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Label logged files, replayed as a bounded stream, with a model warm-started from history."""
    if args.line_tables:
        feed = line_feed(stream_parquet(spark, args.replay, SCHEMAS["replay_lines"]))
    else:
        feed = text_feed(stream_text(spark, args.replay))
    options = {
        "decay": args.decay,
        "start": args.k,
        "schedule": AVAILABLE_NOW,
        "watcher": _show,
    }
    return live.score_feed(
        _read_lines(spark, args.history, args), feed, args.output, **options
    )


def learn_topic(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Score each batch of a topic and then learn from it, starting from history."""
    messages = open_topic(args.topic, args.topic_name).subscribe(spark)
    options = {
        "decay": args.decay,
        "start": args.k,
        "schedule": _build_schedule(args),
        "keep_predictions": True,
    }
    return live.learn_topic(
        _read_lines(spark, args.history, args), messages, args.output, **options
    )


def learn_deliveries(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Learn from a consumer's log delivery by delivery, correcting the model versions that late messages change."""
    log = spark.read.parquet(args.table)
    start = ForgetfulCenters(args.centers.centers, args.decay)
    return live.learn_deliveries(
        log.where(log.topic == args.topic_name), start, args.output
    )


def land_topic(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Land a topic's valid messages in a typed table and all others in a dead-letter table."""
    messages = open_topic(args.topic, args.topic_name).subscribe(spark)
    schedule = _build_schedule(args)
    _, dead_letters = run_concurrently(
        spark,
        lambda: land_readings(messages, f"{args.output}/readings", schedule),
        lambda: land_dead_letters(messages, f"{args.output}/dead_letters", schedule),
    )
    return _count_rejections(dead_letters)


def upsert_roads(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Score a load of road readings and merge it into the table of each report's latest revision."""
    table = roads.scored_reports(spark, f"{args.output}/reports")
    roads.upsert_scored(spark.read.parquet(args.table), args.centers, table)
    return {"cluster_sizes": cluster_sizes(table.read(), args.centers.k)}


def export_roads(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Export scored road readings with one folder per cluster, replacing the last export."""
    members = roads.export_by_cluster(
        spark.read.parquet(args.table), args.centers, f"{args.output}/members"
    )
    return {"cluster_sizes": cluster_sizes(members, args.centers.k)}


def log_jams(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Store each road segment's episodes in cluster 1, with their start, end and speed."""
    return {
        "episodes": roads.write_congestion_episodes(
            spark.read.parquet(args.table), args.centers, Output(args.output)
        )
    }


def publish(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Publish logged lines, or a table of room readings, to a topic."""
    if args.lines:
        payloads = publishing.line_payloads(_read_lines(spark, args.lines, args))
    else:
        payloads = publishing.reading_payloads(spark.read.parquet(args.table))
    return publishing.publish(
        payloads, open_topic(args.topic, args.topic_name), Output(args.output)
    )


def load_rooms(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Load headed room CSV files into a typed table."""
    lines = read_room_lines(spark, _get_room_paths(args))
    return _count_rejections(
        ingest.load_room_csv(lines, Output(args.output), strict=args.strict).rejected
    )


def load_roads(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Load headed road CSV files, each with its own columns, into a typed table."""
    lines = read_numbered_lines(spark, args.csv)
    return _count_rejections(
        ingest.load_road_csv(lines, Output(args.output), strict=args.strict).rejected
    )


def infer_types(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Infer the column types of each of many CSV files."""
    lines = read_numbered_lines(spark, args.csv)
    paths = lines.where("line_no = 1").select("file_id", "file_path")
    types = paths.join(infer_column_types(lines), "file_id").drop("file_id")
    return {"types": Output(args.output).write("types", types)}


def query(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run one of the ready-made queries on a folder of Parquet tables."""
    return {"result": Output(args.output).write("result", args.query(spark, args.data))}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorflock", description="Cluster sensor readings on Spark."
    )
    commands = parser.add_subparsers(dest="name", required=True)

    def add(
        command: Command, *option_sets: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument("--output", required=True, help="the folder for all results")
        for add_options in option_sets:
            add_options(sub)
        return sub

    sub = add(cluster_rooms, _room_input_options, _clustering_options)
    sub.add_argument(
        "--scaling",
        choices=rooms.SCALINGS,
        default="own",
        help="whose statistics scale each dataset",
    )

    sub = add(cluster_roads, _clustering_options, _infer_option)
    sub.add_argument(
        "--scale",
        action=argparse.BooleanOptionalAction,
        help="default: on, except for k-means",
    )
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="a Parquet table of road readings")
    source.add_argument("--csv", help="headed CSV files of road readings")

    sub = add(sweep_roads)
    sub.add_argument("--table", required=True, help="a Parquet table of road readings")
    sub.add_argument(
        "--components",
        type=int,
        nargs="+",
        default=roads.SWEPT_COMPONENT_COUNTS,
        help="default: 1 to 4",
    )

    add(refit_rooms, _room_input_options).add_argument(
        "--training-days", type=int, default=room_days.TRAINING_DAYS
    )
    add(cluster_room_days, _room_input_options, _k_option)
    add(inspect_rooms, _room_input_options)
    add(train_models, _room_input_options, _k_option)
    sub = add(score_saved, _room_input_options)
    sub.add_argument(
        "--models", required=True, help="the output folder of train-models"
    )

    for command in (score_topic, learn_topic):
        add(command, _history_options, _topic_options, _schedule_options).set_defaults(
            decay=live.TOPIC_DECAY
        )
    sub = add(score_replay, _history_options)
    sub.add_argument("--replay", required=True, help="headerless text files to score")
    sub.set_defaults(decay=live.REPLAY_DECAY)

    sub = add(learn_deliveries)
    sub.add_argument(
        "--table",
        required=True,
        help="a Parquet log of messages with their delivery_no",
    )
    sub.add_argument("--topic-name", default=READINGS_TOPIC)
    sub.add_argument(
        "--centers",
        type=_centers,
        default=LIVE_ROOM_STATES,
        help="the starting centres, as JSON",
    )
    sub.add_argument(
        "--decay",
        type=float,
        default=live.TOPIC_DECAY,
        help="the share of weight kept per batch",
    )

    add(land_topic, _topic_options, _schedule_options)
    for command in (upsert_roads, export_roads, log_jams):
        sub = add(command)
        sub.add_argument(
            "--table", required=True, help="a Parquet table of road readings"
        )
        sub.add_argument(
            "--centers",
            type=_centers,
            default=ROAD_STATES,
            help="JSON, as in [[70,68,4],[200,25,19]]",
        )

    sub = add(publish, _topic_options, _line_table_option)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="text files whose lines are sent as they are")
    source.add_argument("--table", help="a Parquet table of room readings")

    add(load_rooms, _room_file_options, _strict_option)
    add(load_roads, _strict_option).add_argument(
        "--csv", required=True, help="headed CSV files"
    )
    add(infer_types).add_argument("--csv", required=True, help="headed CSV files")

    sub = add(query)
    sub.add_argument(
        "query",
        type=_named_query,
        help="module and function, as in evaluation.cluster_silhouette",
    )
    sub.add_argument("--data", required=True, help="the folder of the tables")
    return parser


def _centers(text: str) -> Centers:
    return Centers(json.loads(text))


def _named_query(name: str) -> Query:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"sensorflock.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of setting it aside",
    )


def _infer_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="take CSV columns from the header and the values",
    )


def _k_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--k", type=int, default=2, help="the number of clusters (default: %(default)s)"
    )


def _line_table_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--line-tables",
        action="store_true",
        help="lines come as Parquet tables, not text files",
    )


def _room_file_options(parser: argparse.ArgumentParser) -> None:
    for dataset in DATASETS:
        parser.add_argument(
            f"--{dataset}", help=f"headed CSV files of the dataset {dataset}"
        )


def _room_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table", help="a Parquet table of room readings, in place of CSV files"
    )
    _room_file_options(parser)
    _infer_option(parser)


def _clustering_options(parser: argparse.ArgumentParser) -> None:
    _k_option(parser)
    parser.add_argument("--algorithm", choices=ALGORITHMS, default="kmeans")
    parser.add_argument("--seed", type=int, help="default: 2 for gmm, else 1")
    parser.add_argument("--max-iterations", type=int, default=MAX_ITERATIONS)
    parser.add_argument("--solver", choices=SOLVERS, default="aggregate")


def _history_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--history", required=True, help="headerless text files to start the model from"
    )
    parser.add_argument(
        "--decay",
        type=float,
        help="the share of weight kept per batch (default: %(default)s)",
    )
    _k_option(parser)
    _line_table_option(parser)


def _topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic",
        required=True,
        help="kafka://host:port, or a folder that stands in for a broker",
    )
    parser.add_argument("--topic-name", default=READINGS_TOPIC)


def _schedule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=float,
        default=BATCH_SECONDS,
        help="seconds between triggers; 0 drains at once",
    )
    parser.add_argument(
        "--stop-after",
        type=float,
        default=RUN_SECONDS,
        help="seconds to run; inf for no limit",
    )
    parser.add_argument(
        "--finite",
        action="store_true",
        help="the topic gets no new messages: stop once drained",
    )


def _build_clustering_config(args: argparse.Namespace) -> Clustering:
    return Clustering(
        args.algorithm, args.k, args.seed, args.max_iterations, args.solver
    )


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.every, args.stop_after, args.finite)


def _get_room_paths(args: argparse.Namespace) -> dict[str, str]:
    paths = {
        dataset: getattr(args, dataset)
        for dataset in DATASETS
        if getattr(args, dataset)
    }
    if not paths:
        raise argparse.ArgumentError(None, "no room readings were given")
    return paths


def _load_room_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.table:
        return spark.read.parquet(args.table)
    return _stage_as_parquet(
        read_room_csv(spark, _get_room_paths(args), infer_types=args.infer_types)
    )


def _stage_as_parquet(readings: DataFrame) -> DataFrame:
    """A job reads its input several times, so CSV files are landed as Parquet first."""
    return Output.scratch(readings.sparkSession, "csv").write("readings", readings)


def _read_lines(spark: SparkSession, path: str, args: argparse.Namespace) -> DataFrame:
    return spark.read.parquet(path) if args.line_tables else read_text(spark, path)


def _count_rejections(rejected: DataFrame) -> Tables:
    return {"rejections": rejected.groupBy(REASON_COLUMN).count()}


def _show(name: str, table: DataFrame) -> None:
    print(name)
    table.orderBy(table.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=60)
