"""Jobs that ingest payments from CSV batches or a topic, and publish payments to a topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillguard.schemas import (
    DATASET_SCHEMA,
    DATASET_LINES_SCHEMA,
    MESSAGES_SCHEMA,
    LINEAGE_SCHEMA,
    REJECTED_MESSAGES_SCHEMA,
)
from tillguard.session import run_concurrently
from tillguard.sources import messages
from tillguard.sources.datasets import read_dataset
from tillguard.sources.kafka import Topic
from tillguard.sources.scratch import stage
from tillguard.sources.tables import Table


def ingest_csv_batch(parsed_df: DataFrame, dataset: str, quarantine: str) -> DataFrame:
    """Write parsed CSV lines to a typed dataset and quarantine malformed lines.

    Rows retain their source file and line for lineage. Both outputs are overwritten on each run.
    Returns all lines, both accepted and rejected.
    """
    spark = parsed_df.sparkSession
    dataset_table = Table(spark, dataset, {**LINEAGE_SCHEMA, **DATASET_SCHEMA})
    quarantine_table = Table(spark, quarantine, DATASET_LINES_SCHEMA)
    run_concurrently(
        spark,
        [
            partial(dataset_table.replace, parsed_df.filter("accepted")),
            partial(quarantine_table.replace, parsed_df.filter("NOT accepted")),
        ],
    )
    accepted_df = dataset_table.read().selectExpr(
        *LINEAGE_SCHEMA, "true AS accepted", f"* EXCEPT ({', '.join(LINEAGE_SCHEMA)})"
    )
    return accepted_df.unionByName(
        quarantine_table.read().selectExpr(*LINEAGE_SCHEMA, "false AS accepted"),
        allowMissingColumns=True,
    )


def quarantine_rejected(decoded: DataFrame, quarantine: Table) -> None:
    """Append rejected messages that are not already in the quarantine table."""
    rejected_df = messages.rejected_records(decoded)
    quarantine.append(
        rejected_df.join(quarantine.read(), list(messages.ARRIVAL_ORDER), "left_anti")
    )


def decode_topic(records_df: DataFrame, quarantine: str) -> DataFrame:
    """Decode and deduplicate topic records, and quarantine rejected records with their raw values."""
    decoded = stage(
        messages.clear_accepted_raw_text(messages.decode(records_df)).distinct()
    )
    quarantine_rejected(
        decoded, Table(records_df.sparkSession, quarantine, REJECTED_MESSAGES_SCHEMA)
    )
    return decoded.drop("message_key", "message_value")


def publish(
    spark: SparkSession,
    dataset: str,
    destination: str,
    limit: int | None = None,
    restamp: bool = False,
    quarantine: str | None = None,
) -> None:
    """Publish a dataset's payments to a directory or ``kafka://`` topic for the scoring stream to consume."""
    payments_df = read_dataset(spark, dataset, ["transaction_id"], quarantine)
    encoded_df = messages.encode(
        payments_df if limit is None else payments_df.limit(limit), restamp
    )
    if topic := Topic.parse(destination):
        topic.write(encoded_df)
    else:
        messages_table = Table(spark, destination, MESSAGES_SCHEMA)
        messages_table.append(
            messages.assign_offsets(encoded_df, earlier=messages_table.read())
        )
