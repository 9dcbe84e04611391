"""Streaming pipeline that scores, triages and stores a topic's payments and maintains their live views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.functions.expressions import with_columns
from tillguard.jobs.store import NOT_REVIEWED
from tillguard.jobs.training import train_and_save
from tillguard.model.logistic import score_and_triage
from tillguard.model.registry import Registry, score_point_in_time
from tillguard.schemas import TRANSACTIONS_SCHEMA
from tillguard.sources.datasets import require_dataset
from tillguard.streaming.ledger import Ledger
from tillguard.streaming.runtime import LIVE, TriggerConfig, View, await_all
from tillguard.streaming.sessions import CustomerSessions
from tillguard.streaming.topics import TopicReadOptions, read_topic_stream
from tillguard.streaming.views import Alerts, BatchSummaries, Counters, RecentFeed


class ScoringStream:
    """The ledger and views that the scoring stream maintains under its output location."""

    def __init__(self, spark: SparkSession, output: str):
        self.payments = Ledger(
            spark,
            f"{output}/scored",
            {**TRANSACTIONS_SCHEMA, "model_version": "bigint"},
        )
        self.batches = BatchSummaries(spark, f"{output}/scored")
        self.counters = Counters(spark, f"{output}/counters")
        self.customers = CustomerSessions(spark, f"{output}/customers")
        self.alerts = Alerts(spark, f"{output}/alerts")
        self.feed = RecentFeed(spark, f"{output}/feed")

    def start(
        self,
        records: DataFrame,
        registry: Registry,
        trigger_config: TriggerConfig = LIVE,
        *,
        follow_releases: bool = False,
        live_views: bool = True,
        more_views: Sequence[View] = (),
    ) -> list[StreamingQuery]:
        """Score ``records`` with the model that is current at startup.

        With ``follow_releases``, the registry is reloaded for every batch and each payment is scored with
        the model that was active when it arrived. Views that are enabled later are backfilled.
        """
        model = registry.current()

        def score(messages: DataFrame) -> DataFrame:
            if follow_releases:
                return with_columns(
                    score_point_in_time(messages, registry), **NOT_REVIEWED
                )
            return with_columns(score_and_triage(messages, model), **NOT_REVIEWED)

        views = (
            [self.customers, self.alerts, self.feed, self.counters]
            if live_views
            else []
        )
        return self.payments.start(
            records,
            trigger_config,
            score,
            [*views, *more_views],
            report=self.batches.update,
        )


def score_stream(
    spark: SparkSession,
    source: str,
    models: str,
    output: str,
    trigger_config: TriggerConfig = LIVE,
    joining: TopicReadOptions = TopicReadOptions(),
    **options,
) -> ScoringStream:
    """Run the scoring stream until it is stopped or, with a catch-up trigger, has processed all available data."""
    stream = ScoringStream(spark, output)
    records = read_topic_stream(spark, source, stream.payments.location, joining)
    await_all(stream.start(records, Registry(spark, models), trigger_config, **options))
    return stream


def train_then_score(
    spark: SparkSession,
    dataset: str,
    source: str,
    workspace: str,
    trigger_config: TriggerConfig = LIVE,
    *,
    retrain: bool = False,
    **options,
) -> ScoringStream:
    """Train a model if none exists or ``retrain`` is set, then score the topic. All output goes under ``workspace``."""
    models_path = f"{workspace}/models"
    if retrain or Registry(spark, models_path).highest_version() is None:
        output_paths = (
            f"{workspace}/{name}" for name in ("metrics", "unlabelled", "broken_lines")
        )
        train_and_save(spark, dataset, models_path, *output_paths)
    else:
        require_dataset(spark, dataset)
    return score_stream(
        spark, source, models_path, workspace, trigger_config, **options
    )
