"""Risk signals recomputed from payment history to validate and extend those supplied by producers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr

from tillguard.functions.expressions import aliased_columns
from tillguard.functions.times import DAY, HOUR, event_time
from tillguard.operators.features import with_features
from tillguard.operators.ordered import OrderedGroups, last_before, sum_before
from tillguard.sources.scratch import stage


def _with_trailing_counts(
    payments_df: DataFrame, lookbacks: Mapping[str, int]
) -> DataFrame:
    """Add a rolling count of the customer's payments, including this one, per named lookback in microseconds.

    Each count is the difference of two running counts, so its cost does not depend on how many payments
    the window contains. For a high-volume customer the window bounds can fall in different slices, so
    each payment emits a probe row at each bound and aggregates the running counts found there.
    """
    event_micros = "unix_micros(event_time)"
    is_large = OrderedGroups(
        payments_df, ["customer_id"], [event_micros, "record_id"]
    ).is_large

    customer_window = Window.partitionBy("customer_id").orderBy(expr(event_micros))
    running_counts = {
        offset: count("*").over(
            customer_window.rangeBetween(Window.unboundedPreceding, -offset)
        )
        for offset in (0, *(lookback + 1 for lookback in lookbacks.values()))
    }
    small_groups_df = payments_df.filter(~is_large).withColumns(
        {
            name: running_counts[0] - running_counts[lookback + 1]
            for name, lookback in lookbacks.items()
        }
    )

    # The row with a null "back" is the payment itself. It sorts before probe rows with the same timestamp.
    offset_literals = ", ".join(f"{offset}L" for offset in running_counts)
    exploded_df = payments_df.filter(is_large).selectExpr(
        "*", f"explode(array(NULL, {offset_literals})) AS back"
    )
    sort_order = [f"{event_micros} - coalesce(back, 0)", "back", "record_id"]
    cumulative_df = OrderedGroups(exploded_df, ["customer_id"], sort_order).scan(
        seen=sum_before("int(back IS NULL)")
    )
    count_exprs = {
        name: f"sum(CASE back WHEN 0 THEN seen WHEN {lookback + 1}L THEN -seen END)"
        for name, lookback in lookbacks.items()
    }
    return small_groups_df.unionByName(
        cumulative_df.groupBy(*payments_df.columns).agg(*aliased_columns(**count_exprs))
    )


def compute_velocities(store_df: DataFrame) -> DataFrame:
    """Recompute each payment's 1-hour and 24-hour velocity and return them with the supplied values.

    Replayed payments are deduplicated by transaction id, keeping the earliest stored row.
    """
    supplied_columns = ("txn_velocity_1h", "txn_velocity_24h")
    payment_struct = f"struct(record_id, customer_id, {event_time()} AS event_time, {', '.join(supplied_columns)})"
    dedup_keys = aliased_columns(
        transaction_id="transaction_id",
        alone="if(transaction_id IS NULL, record_id, NULL)",
    )
    deduped_df = (
        store_df.groupBy(*dedup_keys)
        .agg(*aliased_columns(first=f"min_by({payment_struct}, record_id)"))
        .select("first.*")
    )
    payments_df = stage(
        deduped_df.filter("customer_id IS NOT NULL AND event_time IS NOT NULL")
    )
    lookbacks = {"velocity_1h": HOUR, "velocity_24h": DAY}
    return _with_trailing_counts(payments_df, lookbacks).selectExpr(
        "record_id", "customer_id", "event_time", *lookbacks, *supplied_columns
    )


def device_first_use(dataset_df: DataFrame) -> DataFrame:
    """Return each customer-device pair's first use, new-device flag usage and count of earlier customers."""
    usage_df = with_features(dataset_df).dropna(
        subset=["customer_id", "device_id", "event_time"]
    )
    group_keys = ("customer_id", "device_id")
    flag_counts_df = usage_df.groupBy(
        *group_keys,
        *aliased_columns(marked_at="if(new_device_flag = 1, event_time, NULL)"),
    ).agg(*aliased_columns(earliest="min(event_time)", uses="count(*)"))
    is_first_use_marked = "min(marked_at) <=> min(earliest)"
    marked_count = "sum(if(marked_at IS NULL, 0, uses))"
    first_use_df = flag_counts_df.groupBy(*group_keys).agg(
        *aliased_columns(
            first_seen="min(earliest)",
            use_count="sum(uses)",
            marked_new=is_first_use_marked,
            marked_new_later=f"{marked_count} - if({is_first_use_marked}, min_by(uses, marked_at), 0)",
        )
    )
    # Emit a probe row and a counted row per pair. Probes sort first within a timestamp, so ties don't count as earlier.
    exploded_df = stage(first_use_df).selectExpr("*", "explode(array(0, 1)) AS counted")
    device_history = OrderedGroups(
        exploded_df,
        ["device_id"],
        ["unix_micros(first_seen)", "counted", "customer_id"],
    )
    return (
        device_history.scan(earlier_customers=sum_before("counted"))
        .filter("counted = 0")
        .drop("counted")
    )


def rapid_country_changes(store_df: DataFrame, within_micros: int = HOUR) -> DataFrame:
    """Find payments made within ``within_micros`` of the customer's previous payment but from a different country."""
    payments_df = store_df.selectExpr(
        "record_id",
        "customer_id",
        "lower(trim(ip_country)) AS country",
        f"{event_time()} AS event_time",
        "location_mismatch_flag",
    ).filter(
        r"customer_id IS NOT NULL AND country RLIKE r'\A[a-z]{2}\z' AND event_time IS NOT NULL"
    )
    customer_history = OrderedGroups(
        stage(payments_df), ["customer_id"], ["unix_micros(event_time)", "record_id"]
    )
    with_previous_df = customer_history.scan(
        previous=last_before("struct(record_id, country, event_time)")
    )
    is_within_window = f"unix_micros(event_time) - unix_micros(previous.event_time) <= {within_micros}L"
    return with_previous_df.filter(
        f"country != previous.country AND {is_within_window}"
    ).selectExpr(
        "record_id",
        "customer_id",
        "country",
        "event_time",
        "previous.record_id AS previous_record_id",
        "previous.country AS previous_country",
        "previous.event_time AS previous_time",
        "location_mismatch_flag",
    )


def amount_outliers(
    store_df: DataFrame, factor: float = 5, min_prior_payments: int = 5
) -> DataFrame:
    """Find payments above ``factor`` times the mean of the customer's earlier payments."""
    payments_df = store_df.filter(
        "customer_id IS NOT NULL AND amount_src > 0"
    ).selectExpr("record_id", "customer_id", "amount_src", "prediction", "inserted_at")
    customer_history = OrderedGroups(
        payments_df, ["customer_id"], ["unix_micros(inserted_at)", "record_id"]
    )
    with_mean_df = customer_history.scan(
        earlier_count=sum_before("1"), spent=sum_before("amount_src")
    ).selectExpr(
        "record_id",
        "customer_id",
        "amount_src",
        "earlier_count",
        "try_divide(spent, earlier_count) AS earlier_mean",
        "try_divide(amount_src, earlier_mean) AS ratio",
        "prediction",
    )
    is_outlier = col("amount_src") > factor * col("earlier_mean")
    return with_mean_df.filter(
        (col("earlier_count") >= min_prior_payments) & is_outlier
    )


def activity_after_block(store_df: DataFrame, within_micros: int = DAY) -> DataFrame:
    """Find allowed payments within ``within_micros`` after a block for the same customer, with the latest such block.

    Blocks and payments are scanned in one ordered sequence, which avoids joining each payment to all earlier blocks.
    """
    events_df = (
        store_df.filter("customer_id IS NOT NULL")
        .filter(
            "action = 'allowed' OR (action = 'blocked' AND reviewed_at IS NOT NULL)"
        )
        .selectExpr(
            "record_id",
            "customer_id",
            "amount_src",
            "action = 'blocked' AS is_block",
            "if(action = 'blocked', reviewed_at, inserted_at) AS moment",
        )
    )
    # Payments sort before blocks with the same timestamp, so only strictly earlier blocks match.
    customer_history = OrderedGroups(
        events_df, ["customer_id"], ["unix_micros(moment)", "is_block", "record_id"]
    )
    with_block_df = customer_history.scan(
        block=last_before("if(is_block, struct(record_id, moment), NULL)")
    )
    is_within_window = (
        f"unix_micros(moment) - unix_micros(block.moment) <= {within_micros}L"
    )
    return with_block_df.filter(f"NOT is_block AND {is_within_window}").selectExpr(
        "record_id",
        "customer_id",
        "amount_src",
        "moment AS inserted_at",
        "block.record_id AS block_record_id",
        "block.moment AS blocked_at",
    )
