"""Readers for a data folder's standard tables. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.model.registry import Registry
from tillguard.sources.messages import read_records
from tillguard.sources.scratch import create_scratch_folder
from tillguard.sources.tables import read_input, repartition_small_file
from tillguard.streaming.runtime import follow
from tillguard.streaming.topics import read_topic_stream

TABLES = {
    "training_transactions": {**schemas.DATASET_SCHEMA, "amount_src": "string"},
    "dataset_lines": schemas.DATASET_LINES_SCHEMA,
    "wallet_messages": schemas.MESSAGES_SCHEMA,
    "scored_transactions": schemas.TRANSACTIONS_SCHEMA,
    "review_decisions": schemas.DECISIONS_SCHEMA,
    "notification_log": schemas.NOTIFICATIONS_SCHEMA,
    "saved_models": schemas.MODELS_SCHEMA,
    "model_metrics": schemas.METRICS_SCHEMA,
}

_BYTES_PER_WRITING_TASK = 2**22


def location(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_input(spark, location(folder, table_name), TABLES[table_name])


def read_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the table's files in place as a streaming DataFrame."""
    return follow(spark, location(folder, table_name), TABLES[table_name])


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_stream(spark, location(folder, "wallet_messages"))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "scored_transactions")


def read_store_for_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored payments with enough partitions for a rewrite of all columns."""
    return repartition_small_file(
        read_store(spark, folder),
        location(folder, "scored_transactions"),
        _BYTES_PER_WRITING_TASK,
    )


def dataset(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "training_transactions")


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, location(folder, "wallet_messages"))


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "review_decisions")


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "notification_log")


def metrics(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "model_metrics")


def open_registry(spark: SparkSession, folder: str) -> Registry:
    return Registry(spark, location(folder, "saved_models"))


def create_workspace(spark: SparkSession) -> str:
    """Create a scratch folder for one run's output and return its path."""
    return create_scratch_folder(spark).location
