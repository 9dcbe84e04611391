"""Queries for customer aggregates, behaviour over time and link analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs import reports
from tillguard.operators import customers, links, signals, sketches
from tillguard.plans import inputs


def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active customer's payment count, amount and flagged count since their last idle day."""
    return customers.active_customers(inputs.read_store(spark, folder)).select(
        "customer_id",
        "transaction_count",
        "fraud_count",
        "total_amount",
        "avg_amount",
        "first_seen",
        "last_seen",
    )


def customer_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's lifetime totals, review outcomes and latest tier."""
    return customers.risk_profiles(inputs.read_store(spark, folder))


def backfill_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill point-in-time customer totals and review outcomes as of just before each payment, avoiding leakage."""
    return reports.write_customer_features(
        inputs.read_store(spark, folder), inputs.create_workspace(spark)
    )


def recompute_velocities(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each payment's 1-hour and 24-hour velocity and return them with the producer-supplied values."""
    return signals.compute_velocities(inputs.read_store(spark, folder))


def device_first_use(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the supplied new-device flag with each customer's actual first use of a device."""
    return signals.device_first_use(inputs.dataset(spark, folder))


def rapid_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments made within an hour of the customer's previous payment but from a different country."""
    return signals.rapid_country_changes(inputs.read_store(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments of more than five times the customer's running average."""
    return signals.amount_outliers(inputs.read_store(spark, folder))


def activity_after_block(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments allowed within a day after another payment from the same customer was blocked."""
    return signals.activity_after_block(inputs.read_store(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct paying and flagged customers per day and over a rolling 7-day window."""
    return sketches.distinct_customers(inputs.read_store(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customers, devices and IP addresses account for at least 0.5% of payments."""
    return sketches.heavy_hitters(
        inputs.dataset(spark, folder), ["customer_id", "device_id", "ip_address"]
    )


def linked_customer_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rings of customers connected by shared devices or IP addresses, with their fraud totals."""
    return links.find_customer_rings(inputs.dataset(spark, folder))


def fraud_exposure_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hops from each customer to known fraud through shared devices or IP addresses."""
    return links.distance_to_fraud(inputs.dataset(spark, folder))
