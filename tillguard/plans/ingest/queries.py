"""Queries that read, write and validate payments during ingestion."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs import ingest
from tillguard.operators import audits, sketches
from tillguard.operators.features import with_features
from tillguard.plans import inputs
from tillguard.schemas import FEATURES, MESSAGES_SCHEMA
from tillguard.sources.datasets import parse_lines
from tillguard.sources.messages import accepted_records
from tillguard.sources.tables import Table


def load_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw CSV lines into the typed dataset, quarantining malformed lines."""
    output_path = inputs.create_workspace(spark)
    parsed_df = parse_lines(inputs.table(spark, folder, "dataset_lines"))
    return ingest.ingest_csv_batch(
        parsed_df, f"{output_path}/dataset", f"{output_path}/broken_lines"
    )


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the labelled payments to a topic as keyed JSON messages and return the topic's contents."""
    topic_path = inputs.create_workspace(spark)
    ingest.publish(spark, inputs.location(folder, "training_transactions"), topic_path)
    return (
        Table(spark, topic_path, MESSAGES_SCHEMA)
        .read()
        .select("message_key", "message_value")
    )


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each topic record into the 21 schema fields, or report its rejection reason."""
    decoded_df = ingest.decode_topic(
        inputs.records(spark, folder), inputs.create_workspace(spark)
    )
    return decoded_df.selectExpr("shard", "* EXCEPT (shard)")


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model features for every payment in the dataset."""
    features_df = with_features(inputs.dataset(spark, folder))
    return features_df.selectExpr("transaction_id", "event_time", *FEATURES, "is_fraud")


def message_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, redelivered and out-of-order records for each shard of the topic."""
    return audits.delivery_audit(inputs.table(spark, folder, "wallet_messages"))


def message_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, invalid and valid values for each schema field of the accepted messages."""
    return audits.field_audit(inputs.records(spark, folder))


def approx_message_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily message arrival delays, which indicate how long a stream should wait for late data."""
    return sketches.message_lateness(
        accepted_records(inputs.records(spark, folder), ["timestamp"])
    )


def changed_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments resent with a different payload, which the store silently ignores."""
    return audits.changed_resends(inputs.records(spark, folder))


def dataset_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments with conflicting versions in the labelled dataset. Training uses these rows as is."""
    return audits.dataset_conflicts(inputs.dataset(spark, folder))
