"""Streaming room jobs: warm-start a model from historical data, then score a feed or train incrementally."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import LazyTables, collect_at_most, create_small_dataframe
from sensorflock.models import Centers, ForgetfulCenters
from sensorflock.operators.kmeans import StoppingCriteria, fit_kmeans
from sensorflock.operators.points import training_points
from sensorflock.operators.totals import cluster_totals
from sensorflock.plans.ingest import load_feature_lines
from sensorflock.sensors import ROOM_FEATURES
from sensorflock.storage.outputs import Output
from sensorflock.streaming.feeds import Feed
from sensorflock.streaming.history import ModelHistory, ModelVersion
from sensorflock.streaming.learning import TopicLearner
from sensorflock.streaming.runner import TIMED_RUN, Schedule
from sensorflock.streaming.scoring import FeedScorer, BatchCallback

# Decay factors for topic and replay sources: the fraction of its weight that a model retains per batch.
TOPIC_DECAY = 0.1
REPLAY_DECAY = 0.3

BOOTSTRAP_STOPPING = StoppingCriteria(max_iterations=100)
BOOTSTRAP_SEED = 1

# Delivery numbers are collected to the driver. This limit covers years of fetches; a longer log is rejected.
MAX_DELIVERIES = 10_000_000


def warm_start(
    history_lines: DataFrame,
    folder: str,
    decay: float,
    start: Centers | int = 2,
    weights: Sequence[float] | None = None,
) -> list[ModelVersion]:
    """Return the first two model versions: the initial centres, and the model trained on all history as one batch.

    ``start`` is either the initial centres or the number of centres to fit to the unscaled history with k-means.
    Weights default to 1 unless exactly one per centre is given. The parsed history and its quarantined lines
    are written to a timestamped directory under ``folder`` on each attempt.
    """
    attempt_output = Output(f"{folder}/warm_start/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
    history_df = load_feature_lines(history_lines, attempt_output).accepted
    if isinstance(start, Centers):
        totals = cluster_totals(history_df, ROOM_FEATURES, [start])
    else:
        with training_points(history_df, ROOM_FEATURES) as points:
            # With too few distinct points, the duplicate centres get no points and are reinitialised by a cluster split.
            start = fit_kmeans(
                points, start, BOOTSTRAP_SEED, BOOTSTRAP_STOPPING
            ).padded(start)
            totals = points.cluster_totals([start])
    initial_version = ModelVersion.first(
        ForgetfulCenters(start.centers, decay, weights)
    )
    return [initial_version, initial_version.after(None, totals)]


def score_feed(
    history_lines: DataFrame,
    feed: Feed,
    folder: str,
    *,
    decay: float = TOPIC_DECAY,
    start: Centers | int = 2,
    schedule: Schedule = TIMED_RUN,
    watcher: BatchCallback | None = None,
) -> LazyTables:
    """Score a feed with a model trained only on historical data.

    A rerun with the same ``folder`` loads the saved model and resumes where the previous run stopped.
    Returns the tables ``predictions``, ``rejected``, ``previews``, ``batches``, ``triggers`` and ``centers``.
    """
    model_history = ModelHistory(history_lines.sparkSession, f"{folder}/model")
    if not model_history.has(0):
        model_history.commit(0, warm_start(history_lines, folder, decay, start))
    scorer = FeedScorer(feed, model_history.latest().models[0], folder, watcher)
    scorer.run(schedule)
    return LazyTables(
        predictions=scorer.predictions,
        rejected=scorer.rejected,
        previews=scorer.previews,
        batches=scorer.reports_by_batch,
        triggers=scorer.reports_by_trigger,
        centers=lambda: _get_latest_centers(model_history),
    )


def learn_topic(
    history_lines: DataFrame,
    messages: DataFrame,
    folder: str,
    *,
    decay: float = TOPIC_DECAY,
    start: Centers | int = 2,
    schedule: Schedule = TIMED_RUN,
    keep_predictions: bool = False,
) -> LazyTables:
    """Incrementally train a warm-started model on a topic. A rerun resumes without reading the historical data.

    Returns the tables ``versions``, the latest ``centers`` and, with ``keep_predictions``, ``predictions``.
    """
    learner = TopicLearner(
        messages.sparkSession, folder, keep_predictions=keep_predictions
    )
    if not learner.started:
        learner.start(*warm_start(history_lines, folder, decay, start))
    learner.run(messages, schedule)
    return LazyTables(
        predictions=learner.predictions,
        versions=lambda: learner.history.table(ROOM_FEATURES),
        centers=lambda: _get_latest_centers(learner.history),
    )


def learn_deliveries(
    deliveries: DataFrame, start: ForgetfulCenters, folder: str
) -> LazyTables:
    """Train on a consumer's message log, replaying deliveries in arrival order (``delivery_no``).

    Each delivery is processed and committed before the next is read. A rerun with the same ``folder`` skips
    processed deliveries, so the log must be append-only. Returns the latest ``centers`` and the ``revisions``
    table: each model version that a delivery created or recomputed, as of that delivery.
    """
    spark = deliveries.sparkSession
    learner = TopicLearner(spark, folder)
    learner.start(ModelVersion.first(start))
    learner.catch_up()
    delivery_rows = collect_at_most(
        deliveries.select("delivery_no").distinct(), MAX_DELIVERIES, "deliveries"
    )
    indexed_deliveries = list(
        enumerate(sorted(delivery_no for (delivery_no,) in delivery_rows))
    )
    for micro_batch_id, delivery_no in indexed_deliveries[
        learner.history.latest().progress.landed + 1 :
    ]:
        learner.learn(
            deliveries.where(F.col("delivery_no") == delivery_no), micro_batch_id
        )

    def build_revisions() -> DataFrame:
        delivery_lookup_df = create_small_dataframe(
            spark, indexed_deliveries, "landed bigint, delivery_no bigint"
        )
        versions_df = learner.history.revisions(ROOM_FEATURES).join(
            delivery_lookup_df, "landed"
        )
        return versions_df.select(
            "delivery_no",
            "batch_start",
            "cluster_id",
            "n_records",
            "weight",
            *ROOM_FEATURES,
        )

    return LazyTables(
        revisions=build_revisions, centers=lambda: _get_latest_centers(learner.history)
    )


def _get_latest_centers(model_history: ModelHistory) -> DataFrame:
    return model_history.latest_table(ROOM_FEATURES).select(
        "cluster_id", "weight", *ROOM_FEATURES, "total_weight"
    )
