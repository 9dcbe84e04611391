"""Run scoring, review, notifications and monitoring against one shared store."""

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs.reports import publish_monitor
from tillguard.jobs.store import Store, process_review_log, merge_ledger_entries
from tillguard.schemas import DECISIONS_SCHEMA
from tillguard.sources.commits import CommitLog
from tillguard.sources.folders import Folder
from tillguard.sources.tables import read_input
from tillguard.streaming.ledger import LedgerConsumer
from tillguard.streaming.runtime import CATCH_UP, LIVE, BatchView, TriggerConfig
from tillguard.streaming.scoring import ScoringStream, score_stream


class StoreSink(BatchView):
    """A view that merges the scoring stream at ``output`` into a store. The store keeps one cursor per stream."""

    def __init__(self, store: Store, output: str):
        stream_id = hashlib.sha256(
            Folder(store.spark, output).address.encode()
        ).hexdigest()[:16]
        super().__init__(f"{store.location}/feeds/{stream_id}")
        self._store = store

    def update(self, batch: DataFrame, batch_id: int) -> None:
        merge_ledger_entries(batch, self._store)

    def read(self) -> DataFrame:
        return self._store.transactions.read()


def sync_store(output: str, store: Store) -> None:
    """Merge the scoring stream's inserts and retractions since the last sync into the store."""
    LedgerConsumer(
        ScoringStream(store.spark, output).payments.entries, StoreSink(store, output)
    ).catch_up()


def run_pipeline(
    spark: SparkSession,
    location: str,
    source: str,
    models_path: str,
    decisions_path: str,
    trigger_config: TriggerConfig = LIVE,
) -> None:
    """Repeatedly score new messages into the store at ``location``, apply review decisions and refresh the monitor.

    The steps run sequentially, so the store has a single writer. Every batch is written to the store before the
    next is read, and each step is idempotent. With a catch-up trigger, the loop runs once.
    """
    store = Store(spark, location)
    output = f"{location}/stream"
    sink = StoreSink(store, output)
    snapshots = CommitLog(spark, f"{location}/monitor")
    last_input_state = None
    store.require()
    while True:
        review_log = read_input(spark, decisions_path, DECISIONS_SCHEMA, check=True)
        stream = score_stream(
            spark,
            source,
            models_path,
            output,
            CATCH_UP,
            live_views=False,
            more_views=[sink],
        )
        input_state = (
            stream.payments.entries.commits.in_force()[-1:],
            set(review_log.inputFiles()),
        )
        if input_state != last_input_state:
            process_review_log(review_log, store)
            publish_monitor(store.payments(), store.metrics.read(), snapshots)
            last_input_state = input_state
        if trigger_config.stops:
            return
        time.sleep(trigger_config.interval_seconds)
