"""Live views of a stream of scored payments.

Each view accepts plain scored rows or weighted ledger entries. No watermark is set by default,
so late rows are always counted and arrival order never changes the final result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, window
from pyspark.sql.streaming import StreamingQuery

from tillguard.functions.expressions import (
    with_columns,
    prevent_inlining,
    aliased_columns,
    safe_percent,
    total,
)
from tillguard.functions.sums import reversible_sum, sum_to_double, summand
from tillguard.functions.times import (
    event_time,
    add_seconds,
    seconds_between,
    time_bucket,
)
from tillguard.operators.alerts import ALERT_CONDITION
from tillguard.operators.search import top_n
from tillguard.policy import ALERT_SECONDS, FLAGGED, HIGH_RISK
from tillguard.schemas import TRANSACTIONS_SCHEMA, pick_columns
from tillguard.sources.tables import KeyedTable, Table
from tillguard.streaming.runtime import (
    BatchView,
    TriggerConfig,
    start_query,
    with_default_weight,
)


def _with_event_time(rows: DataFrame, max_lateness: str | None) -> DataFrame:
    events = with_default_weight(rows).select(
        "*",
        prevent_inlining(expr(event_time())).alias("event_time"),
        *aliased_columns(amount=summand("amount_src", "weight")),
    )
    return (
        events
        if max_lateness is None
        else events.withWatermark("event_time", max_lateness)
    )


class Counters(BatchView):
    """Running counts of total and flagged payments."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(location, needs=["prediction"])
        self._table = Table(
            spark,
            f"{location}/counters",
            {"total_transactions": "bigint", "total_frauds": "bigint"},
        )
        self._totals = aliased_columns(
            **{name: total(name) for name in self._table.columns}
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        deltas = batch.select(
            *aliased_columns(
                total_transactions="weight", total_frauds=f"if({FLAGGED}, weight, 0)"
            )
        )
        self._table.replace(
            self._table.read(before=batch_id).unionByName(deltas).agg(*self._totals),
            batch_id,
        )

    def read(self) -> DataFrame:
        totals = self._table.read().agg(*self._totals)
        return with_columns(
            totals, fraud_rate=safe_percent("total_frauds", "total_transactions")
        )


class Alerts(BatchView):
    """One expiring alert per flagged transaction id, built from its latest flagged row.

    Rows that raise no alert are grouped under a null id. That sentinel row is not an alert: it stores the
    stream's current time in the same commit as the alerts whose expiry is checked against it.
    """

    def __init__(
        self, spark: SparkSession, location: str, seconds: int = ALERT_SECONDS
    ):
        schema = {
            "transaction_id": "string",
            "record_id": "bigint",
            "alerted_at": "timestamp",
            "payload": "string",
        }
        super().__init__(location)
        self._table = KeyedTable(
            spark,
            f"{location}/alerts",
            schema,
            key=["transaction_id"],
            newest_by="alerted_at, record_id, removed",
        )
        self._seconds = seconds

    def update(self, batch: DataFrame, batch_id: int) -> None:
        fields = ", ".join(f"`{name}`" for name in batch.columns if name != "weight")
        json_options = """map('timestampFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", 'timeZone', 'UTC')"""
        payload = (
            f"if({ALERT_CONDITION}, to_json(struct({fields}), {json_options}), NULL)"
        )
        entry = f"struct(inserted_at AS alerted_at, record_id, weight < 0 AS withdrawn, {payload} AS payload)"
        alerts = (
            batch.select(
                *aliased_columns(
                    transaction_id=f"if({ALERT_CONDITION}, transaction_id, NULL)",
                    entry=entry,
                )
            )
            .groupBy("transaction_id")
            .agg(*aliased_columns(newest="max(entry)"))
            .select("transaction_id", "newest.*")
        )
        self._table.upsert(
            alerts, batch_id, removed="withdrawn AND transaction_id IS NOT NULL"
        )

    def read(self) -> DataFrame:
        entries = with_columns(
            self._table.read(), expires_at=add_seconds("alerted_at", self._seconds)
        )
        now = entries.agg(F.max("alerted_at")).scalar()
        status = when(col("expires_at") > now, "active").otherwise("expired")
        return entries.filter("transaction_id IS NOT NULL").select(
            "transaction_id",
            "record_id",
            "alerted_at",
            "expires_at",
            status.alias("status"),
            "payload",
        )


class RecentFeed(BatchView):
    """The most recent payments. Each batch is ranked against the previous feed rather than the full history."""

    def __init__(self, spark: SparkSession, location: str, length: int = 200):
        display_columns = (
            "transaction_id",
            "username",
            "channel",
            "amount_src",
            "fraud_probability",
            "action",
        )
        self._table = Table(
            spark,
            f"{location}/feed",
            pick_columns(
                TRANSACTIONS_SCHEMA, "record_id", *display_columns, "inserted_at"
            ),
        )
        super().__init__(location, needs=list(self._table.columns))
        self._length = length

    def update(self, batch: DataFrame, batch_id: int) -> None:
        candidates = self._table.read(before=batch_id).unionByName(
            batch.select(*self._table.columns)
        )
        unretracted = candidates.join(
            batch.filter("weight < 0"), "record_id", "left_anti"
        )
        self._table.replace(top_n(unretracted, self._length), batch_id)

    def read(self, limit: int | None = None) -> DataFrame:
        return top_n(self._table.read(), self._length if limit is None else limit)


class BatchSummaries(BatchView):
    """Total, flagged and high-risk payment counts for each non-empty batch."""

    _MEASURES = {
        "first_record_id": "min(record_id)",
        "last_record_id": "max(record_id)",
        "total": "count(*)",
        "fraud_count": f"count_if({FLAGGED})",
        "high_risk_count": f"count_if({HIGH_RISK})",
    }

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            location, needs=["record_id", "prediction", "fraud_probability"]
        )
        self._table = Table(
            spark,
            f"{location}/batches",
            dict.fromkeys(("batch_id", *self._MEASURES), "bigint"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        summary = batch.filter("weight > 0").agg(
            *aliased_columns(batch_id=f"{batch_id}L", **self._MEASURES)
        )
        self._table.append(summary.filter("total > 0"), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class TimeBuckets:
    """Payment volume per event-time bucket. A late payment updates the earlier bucket it belongs to.

    ``max_lateness``, such as ``"7 days"``, sets a watermark so Spark can evict older buckets and drop their late rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        minutes: int = 5,
        max_lateness: str | None = None,
    ):
        schema = {
            "bucket_start": "timestamp",
            "total": "bigint",
            "fraud_count": "bigint",
            "avg_amount": "double",
        }
        self._location = location
        self._table = KeyedTable(
            spark, f"{location}/buckets", schema, key=["bucket_start"]
        )
        self._minutes = minutes
        self._max_lateness = max_lateness

    def start(self, rows: DataFrame, trigger_config: TriggerConfig) -> StreamingQuery:
        aggregates = aliased_columns(
            total=total("weight"),
            fraud_count=total("weight", where=FLAGGED),
            priced=total("weight", where="amount_src IS NOT NULL"),
            amounts=reversible_sum("amount"),
        )
        events = _with_event_time(rows, self._max_lateness)
        buckets = events.groupBy(time_bucket("event_time", self._minutes)).agg(
            *aggregates
        )

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            mean_expr = f"try_divide({sum_to_double('amounts')}, priced)"
            updates = with_columns(
                batch, bucket_start="window.start", avg_amount=mean_expr
            )
            self._table.upsert(updates, batch_id, removed="total = 0")

        return start_query(buckets, upsert_batch, self._location, trigger_config)

    def read(self) -> DataFrame:
        return self._table.read()


class VelocityBursts:
    """Customers with ``at_least`` or more payments in a one-hour window that slides every five minutes.

    ``max_lateness``, such as ``"7 days"``, sets a watermark so Spark can evict older windows and drop their late rows.
    """

    FIELDS = pick_columns(TRANSACTIONS_SCHEMA, "customer_id", "timestamp", "amount_src")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        at_least: int = 5,
        max_lateness: str | None = None,
    ):
        key_schema = {"customer_id": "string", "period_start": "timestamp"}
        schema = {**key_schema, "transaction_count": "bigint", "total_amount": "double"}
        self._location = location
        self._table = KeyedTable(
            spark, f"{location}/bursts", schema, key=list(key_schema)
        )
        self._at_least = at_least
        self._max_lateness = max_lateness

    def start(self, rows: DataFrame, trigger_config: TriggerConfig) -> StreamingQuery:
        # One window per sliding period would need twelve state entries per payment. Grouping the twelve
        # periods that start in the same hour into one window reduces that to two.
        events = _with_event_time(
            rows.filter("customer_id IS NOT NULL"), self._max_lateness
        )
        windowed = with_columns(
            events.withColumn("span", window("event_time", "115 minutes", "1 hour")),
            slot=f"floor({seconds_between('span.start', 'event_time')} / 300)",
        )
        period_aggregates = ", ".join(
            f"""struct(
                {total("weight", where=in_period)} AS transaction_count,
                {reversible_sum("amount", where=in_period)} AS amounts
            )"""
            for in_period in (
                f"slot BETWEEN {start_slot} AND {start_slot + 11}"
                for start_slot in range(12)
            )
        )
        spans = windowed.groupBy("customer_id", "span").agg(
            *aliased_columns(
                periods=f"array({period_aggregates})", withdrawn="count_if(weight < 0)"
            )
        )
        period_start_expr = "timestamp_seconds(unix_seconds(span.start) + 300 * slot)"
        # Keep periods that may have met the threshold before retractions, so the upsert can delete them.
        periods = (
            spans.selectExpr("*", "posexplode(periods) AS (slot, period)")
            .filter(f"period.transaction_count + withdrawn >= {self._at_least}")
            .selectExpr(
                "customer_id", f"{period_start_expr} AS period_start", "period.*"
            )
            .withColumn("total_amount", expr(sum_to_double("amounts")))
        )

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            self._table.upsert(
                batch, batch_id, removed=f"transaction_count < {self._at_least}"
            )

        return start_query(periods, upsert_batch, self._location, trigger_config)

    def read(self) -> DataFrame:
        return self._table.read()
