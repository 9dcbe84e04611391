"""Link analysis of customers who share devices or IP addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from tillguard.functions.expressions import aliased_columns
from tillguard.operators.distances import nearest_sources
from tillguard.operators.graph import connected_components
from tillguard.operators.ordered import OrderedGroups, group_min, group_sum
from tillguard.sources.scratch import stage

# A device or IP address with more customers than this is treated as public and creates no links.
PUBLIC_GROUP_THRESHOLD = 50


def shared_identifier_groups(
    payments: DataFrame, public_threshold: int = PUBLIC_GROUP_THRESHOLD
) -> DataFrame:
    """Return a ``members`` array of customer ids for each shared, non-public device or IP address."""
    identifier_cols = ("kind", "handle")
    customer_identifiers = (
        payments.selectExpr(
            "customer_id", "stack(2, 0, device_id, 1, ip_address) AS (kind, handle)"
        )
        .filter("customer_id IS NOT NULL AND handle != ''")
        .distinct()
    )
    # One customer over the threshold marks an identifier as public, so the rest need not be collected.
    # Spark pushes the row number limit below the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*identifier_cols).orderBy("customer_id")
    )
    capped = customer_identifiers.withColumn("place", row_number).filter(
        col("place") <= public_threshold + 1
    )
    groups = capped.groupBy(*identifier_cols).agg(
        *aliased_columns(members="sort_array(collect_list(customer_id))")
    )
    return groups.filter(size("members").between(2, public_threshold)).select("members")


def _known_fraudsters(payments: DataFrame) -> DataFrame:
    return (
        payments.filter("customer_id IS NOT NULL AND is_fraud = 1")
        .selectExpr("customer_id AS node")
        .distinct()
    )


def find_customer_rings(
    payments: DataFrame, public_threshold: int = PUBLIC_GROUP_THRESHOLD
) -> DataFrame:
    """Return every linked customer with their ring's id, size and number of known fraudsters."""
    components = connected_components(
        stage(shared_identifier_groups(payments, public_threshold))
    )
    fraudsters = _known_fraudsters(payments).withColumn("has_fraud", lit(1))
    members = stage(components.join(fraudsters, "node", "left"))
    ring_stats = OrderedGroups(members, ["component"], ["node"]).scan(
        ring_id=group_min("node"),
        ring_size=group_sum("1"),
        fraud_customers=group_sum("coalesce(has_fraud, 0)"),
    )
    return ring_stats.selectExpr(
        "node AS customer_id", "ring_id", "ring_size", "fraud_customers"
    )


def distance_to_fraud(
    payments: DataFrame, public_threshold: int = PUBLIC_GROUP_THRESHOLD
) -> DataFrame:
    """Return each customer's distance in hops to the nearest known fraudster, or null if none is reachable."""
    groups = stage(shared_identifier_groups(payments, public_threshold))
    distances = nearest_sources(groups, _known_fraudsters(payments))
    customers = (
        payments.filter("customer_id IS NOT NULL")
        .selectExpr("customer_id AS node")
        .distinct()
    )
    return customers.join(distances, "node", "left").selectExpr(
        "node AS customer_id", "hops", "source AS nearest_source"
    )
