"""Data quality checks on incoming data: topic delivery, field validity and conflicting duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillguard.functions.expressions import prevent_inlining, aliased_columns
from tillguard.functions.parsing import matches_any_word
from tillguard.functions.times import event_time
from tillguard.operators.ordered import OrderedGroups, max_before
from tillguard.policy import CHANNELS, KYC_TIERS, LABELLED
from tillguard.schemas import PAYLOAD_SCHEMA
from tillguard.sources.messages import ACCEPTED, accepted_records, decode, parse_fields

# Validation rules that fields must satisfy in addition to their declared types.
_FIELD_RULES = {
    "timestamp": f"{event_time()} IS NOT NULL",
    "new_device": matches_any_word("new_device", "true", "false"),
    "location_mismatch": matches_any_word("location_mismatch", "true", "false"),
    "channel": f"channel IN {CHANNELS}",
    "kyc_tier": f"kyc_tier IN {KYC_TIERS}",
    "is_fraud": LABELLED,
}


def delivery_audit(records: DataFrame) -> DataFrame:
    """Count lost records, duplicate reads and out-of-order records per shard."""
    reads = records.selectExpr("shard", "message_offset", "received_at", "1L AS reads")
    scanned = OrderedGroups(
        reads, ["shard"], ["message_offset"], merge_ties={"reads": "sum(reads)"}
    ).scan(
        previous_offset=max_before("message_offset"),
        latest_before=max_before("received_at"),
    )
    offset_gap = "coalesce(message_offset - previous_offset - 1, 0)"
    return scanned.groupBy("shard").agg(
        *aliased_columns(
            record_count="count(*)",
            reread_count="sum(reads - 1)",
            first_offset="min(message_offset)",
            last_offset="max(message_offset)",
            lost_count=f"sum({offset_gap})",
            gap_count=f"count_if({offset_gap} > 0)",
            longest_gap=f"max({offset_gap})",
            out_of_order_count="count_if(received_at < latest_before)",
        )
    )


def _bitmask_expr(conditions: list[str]) -> str:
    return " + ".join(
        f"if({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )


def field_audit(records: DataFrame) -> DataFrame:
    """Count missing, invalid and valid values for each payload field across accepted messages.

    Scoring silently imputes bad values, so this audit is where producer errors surface. Each message is
    reduced to two bitmasks before the shuffle that removes duplicate reads.
    """
    numeric_fields = [
        name for name, data_type in PAYLOAD_SCHEMA.items() if data_type != "string"
    ]
    raw_values = prevent_inlining(
        parse_fields(dict.fromkeys(numeric_fields, "string"))
    ).alias("sent")
    present = [
        f"{'sent.' if name in numeric_fields else ''}`{name}` IS NOT NULL"
        for name in PAYLOAD_SCHEMA
    ]
    valid = [_FIELD_RULES.get(name, f"`{name}` IS NOT NULL") for name in PAYLOAD_SCHEMA]
    masks = (
        decode(records)
        .filter(ACCEPTED)
        .select("*", raw_values)
        .select(
            "shard",
            "message_offset",
            *aliased_columns(
                present=_bitmask_expr(present), valid=_bitmask_expr(valid)
            ),
        )
        .distinct()
    )
    count_structs = ", ".join(f"""struct(
            '{name}' AS field_name,
            count_if(getbit(present, {bit}) = 0) AS missing_count,
            count_if(getbit(present, {bit}) > getbit(valid, {bit})) AS invalid_count,
            count_if(getbit(valid, {bit}) = 1) AS valid_count
        )""" for bit, name in enumerate(PAYLOAD_SCHEMA))
    return masks.agg(*aliased_columns(fields=f"array({count_structs})")).selectExpr(
        "inline(fields)"
    )


def _find_conflicts(
    df: DataFrame, compare_columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return transaction ids with conflicting rows, along with the row count and the columns that differ.

    Columns are compared by a 64-bit hash, which keeps the aggregation state small and fixed-size.
    """
    diff_exprs = ", ".join(
        f"if(min(xxhash64(`{name}`)) != max(xxhash64(`{name}`)), '{name}', NULL)"
        for name in compare_columns
    )
    grouped = df.filter("transaction_id IS NOT NULL").groupBy("transaction_id")
    return grouped.agg(
        *aliased_columns(
            copies="count(*)", differs_in=f"concat_ws('; ', {diff_exprs})", **extra_aggs
        )
    ).filter("differs_in != ''")


def changed_resends(records: DataFrame) -> DataFrame:
    """Find payments that were resent with a different payload. The store keeps only the first message."""
    compare_columns = [
        name
        for name in PAYLOAD_SCHEMA
        if name not in ("transaction_id", "ingestion_time")
    ]
    return _find_conflicts(
        accepted_records(records),
        compare_columns,
        first_received="min(received_at)",
        last_received="max(received_at)",
    )


def dataset_conflicts(dataset: DataFrame) -> DataFrame:
    """Find payments with conflicting duplicates in the dataset, and count their rows per label."""
    compare_columns = [name for name in dataset.columns if name != "transaction_id"]
    return _find_conflicts(
        dataset,
        compare_columns,
        fraud_labels="count_if(is_fraud = 1)",
        legit_labels="count_if(is_fraud = 0)",
    )
