"""Queries that build, search, append to and export the store of scored payments."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from tillguard.jobs import reports, store
from tillguard.operators import monitoring, search
from tillguard.plans import inputs
from tillguard.schemas import NOTIFICATIONS_SCHEMA, TRANSACTIONS_SCHEMA
from tillguard.session import run_concurrently
from tillguard.sources.exports import read_export


def initialize_store(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a store deduplicated by transaction ID and report what was retained and dropped."""
    return store.initialize(
        inputs.read_store(spark, folder),
        inputs.metrics(spark, folder),
        inputs.create_workspace(spark),
    )


def lay_out_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a copy of the store by date partition, sorted by prediction, and return each row's file and position."""
    table = store.Store(spark, inputs.create_workspace(spark)).transactions
    table.replace(inputs.read_store_for_rewrite(spark, folder))
    table.lay_out(store.FILE_BYTES)
    compacted_df = table.scan(table.commits.in_force()).selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index + 1 AS row_in_file"
    )
    file_number = (
        row_number().over(Window.partitionBy("date").orderBy("file")).cast("long")
    )
    files_df = (
        compacted_df.select("date", "file")
        .distinct()
        .select("file", file_number.alias("file_number"))
    )
    return compacted_df.join(files_df, "file").selectExpr(
        "record_id",
        "date AS insert_date",
        "file_number",
        "row_in_file",
        "transaction_id",
        "customer_id",
        "channel",
        "prediction",
        "fraud_probability",
        "action",
        "case_status",
        "inserted_at",
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored payments and recorded training runs."""
    return monitoring.table_sizes(
        inputs.read_store(spark, folder), inputs.metrics(spark, folder)
    )


def append_new_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the topic into a copy of the store and return the newly inserted payments."""
    target_store = store.Store(spark, inputs.create_workspace(spark))
    target_store.transactions.replace(inputs.read_store_for_rewrite(spark, folder))
    inserted_df = store.backfill(
        inputs.records(spark, folder),
        inputs.open_registry(spark, folder).current(),
        target_store,
    )
    return inserted_df.select(
        "transaction_id",
        "customer_id",
        "received_at",
        "amount_src",
        "fraud_probability",
        "prediction",
        "action",
        "case_status",
    )


def rescore_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore every stored payment with the current model, preserving review decisions."""
    model = inputs.open_registry(spark, folder).current()
    target_store = store.Store(spark, inputs.create_workspace(spark))
    return store.rescore(
        inputs.read_store_for_rewrite(spark, folder), model, target_store
    ).select(
        "record_id",
        "model_version",
        "fraud_probability",
        "prediction",
        "action",
        "case_status",
        "old_action",
    )


def transaction_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored payment for each transaction ID referenced by a decision."""
    columns = (
        "customer_id",
        "amount_src",
        "fraud_probability",
        "action",
        "case_status",
        "inserted_at",
    )
    return search.lookup_transactions(
        inputs.read_store(spark, folder), inputs.read_decisions(spark, folder), columns
    )


def find_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 highest-scoring stored web payments with an amount above 1,000."""
    matches_df = search.find(
        inputs.read_store(spark, folder),
        "channel = 'web' AND amount_src > 1000",
        "fraud_probability",
    )
    return matches_df.select(
        "ordinal",
        "record_id",
        "transaction_id",
        "customer_id",
        "amount_src",
        "fraud_probability",
        "action",
        "inserted_at",
    )


def export_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all, flagged and blocked payments as CSV files, newest first, and read them back."""
    payments_df = inputs.read_store(spark, folder)
    output_dir = inputs.create_workspace(spark)

    def export_and_read(export_type: str) -> DataFrame:
        export_path = reports.export_transactions(payments_df, export_type, output_dir)
        return read_export(spark, export_path, TRANSACTIONS_SCHEMA).selectExpr(
            f"'{export_type}' AS export_type",
            "ordinal",
            "record_id",
            "transaction_id",
            "username",
            "channel",
            "amount_src",
            "fraud_probability",
            "action",
            "case_status",
            "inserted_at",
        )

    export_dfs = run_concurrently(
        spark,
        [partial(export_and_read, export_type) for export_type in reports.EXPORT_TYPES],
    )
    return reduce(DataFrame.unionAll, export_dfs)


def export_notifications_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the notification log with its multi-line bodies, newest first, and read it back."""
    export_path = reports.export_notifications(
        inputs.read_notices(spark, folder), inputs.create_workspace(spark)
    )
    return read_export(spark, export_path, NOTIFICATIONS_SCHEMA)
