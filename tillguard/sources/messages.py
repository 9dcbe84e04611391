"""Encode and decode payment messages, stored as JSON objects in the records of a sharded topic."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, from_json, when

from tillguard.functions.expressions import (
    ROW_INDEX_IN_PARTITION,
    with_columns,
    prevent_inlining,
    aliased_columns,
)
from tillguard.functions.parsing import as_double, finite_or_null
from tillguard.functions.times import SECOND
from tillguard.schemas import (
    PAYLOAD_SCHEMA,
    MESSAGES_SCHEMA,
    REJECTED_MESSAGES_SCHEMA,
    ColumnTypes,
    to_ddl,
    pick_columns,
)
from tillguard.sources.tables import read_input, repartition_small_file

ACCEPTED = "reject_reason IS NULL"
ARRIVAL_ORDER = ("received_at", "shard", "message_offset")

BYTES_PER_DECODING_TASK = 2**19

_RAW_COLUMNS = ("message_key", "message_value", "reject_reason")
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_trouble",
    # By default the parser rejects long numbers and deep nesting, even in fields outside the schema.
    **dict.fromkeys(("maxNumLen", "maxNestingDepth", "maxStringLen"), str(2**31 - 1)),
}

# Spark stops parsing at the first object's closing brace and ignores trailing content. A sentinel
# field inserted before the value's last brace is therefore parsed only if there is no trailing content.
# The sentinel is randomly generated in each process so that producers cannot spoof it.
_SENTINEL = secrets.token_hex(12)
_SENTINEL_SUFFIX = f',"_whole":"{_SENTINEL}"}}'

# Fast path: nearly every value ends in a closing brace, and dropping a byte is much cheaper than a regex.
_VALUE_WITH_SENTINEL = rf"""if(
    endswith(message_value, '}}'),
    concat(string(substr(binary(message_value), 1, octet_length(message_value) - 1)), '{_SENTINEL_SUFFIX}'),
    regexp_replace(message_value, r'[}}][ \t\r\n]++\z', '{_SENTINEL_SUFFIX}')
)"""
_IS_EMPTY_OBJECT = r"message_value RLIKE r'\A[ \t\r\n]*+\{[ \t\r\n]*+\}[ \t\r\n]*+\z'"


def read_records(spark: SparkSession, location: str, check: bool = False) -> DataFrame:
    """Read a table of topic records, repartitioning if needed to parallelize decoding."""
    return repartition_small_file(
        read_input(spark, location, MESSAGES_SCHEMA, check),
        location,
        BYTES_PER_DECODING_TASK,
    )


def parse_fields(fields: ColumnTypes) -> Column:
    """Parse the given fields of ``message_value`` into a struct. Values of the wrong type become null."""
    schema = to_ddl({**fields, "_whole": "string", "_trouble": "string"})
    return from_json(expr(_VALUE_WITH_SENTINEL), schema, _STRICT_JSON)


def decode(records_df: DataFrame, fields: Iterable[str] = PAYLOAD_SCHEMA) -> DataFrame:
    """Add ``reject_reason`` and the requested payload fields to batch or streaming records.

    The reason is ``malformed`` for a value that is not a single JSON object, ``missing_id`` for an
    object without a transaction id, and null for an accepted message. Fields of rejected messages
    are null. Requesting fewer ``fields`` makes parsing cheaper; the id is always included.
    """
    fields = pick_columns(PAYLOAD_SCHEMA, "transaction_id", *fields)
    parsed_df = records_df.select(
        "*", prevent_inlining(parse_fields(fields)).alias("parsed")
    )
    # Spark marks both type mismatches and syntax errors as corrupt records. To tell them apart,
    # reparse only those few messages without the typed fields.
    is_valid_json = (
        expr("parsed._trouble IS NULL") | parse_fields({})["_trouble"].isNull()
    )
    reject_reason = (
        when(
            (col("parsed._whole") == _SENTINEL) & is_valid_json,
            expr("if(parsed.transaction_id != '', NULL, 'missing_id')"),
        )
        .when(expr(_IS_EMPTY_OBJECT), "missing_id")
        .otherwise("malformed")
    )
    return parsed_df.select(
        "*", prevent_inlining(reject_reason).alias("reject_reason")
    ).selectExpr(
        *REJECTED_MESSAGES_SCHEMA,
        *(f"if({ACCEPTED}, parsed.`{name}`, NULL) AS `{name}`" for name in fields),
    )


def accepted_records(
    records_df: DataFrame, fields: Iterable[str] = PAYLOAD_SCHEMA
) -> DataFrame:
    """Decode the records and return the distinct accepted ones. Resent payments are not deduplicated."""
    return decode(records_df, fields).filter(ACCEPTED).drop(*_RAW_COLUMNS).distinct()


def rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct rejected records with their raw value and reject reason."""
    return (
        decoded_df.filter(f"NOT {ACCEPTED}")
        .selectExpr(*REJECTED_MESSAGES_SCHEMA)
        .distinct()
    )


def clear_accepted_raw_text(decoded_df: DataFrame) -> DataFrame:
    """Set the raw key and value of accepted messages to null to reduce shuffle size."""
    return with_columns(
        decoded_df,
        **{
            name: f"if({ACCEPTED}, NULL, {name})"
            for name in ("message_key", "message_value")
        },
    )


def deduplicate_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the earliest accepted message for each transaction id, by arrival order."""
    accepted_df = decoded_df.filter(ACCEPTED).drop(*_RAW_COLUMNS)
    value_columns = ", ".join(
        f"`{name}`" for name in accepted_df.columns if name != "transaction_id"
    )
    earliest_agg = aliased_columns(
        first=f"min_by(struct({value_columns}), struct({', '.join(ARRIVAL_ORDER)}))"
    )
    return (
        accepted_df.groupBy("transaction_id")
        .agg(*earliest_agg)
        .select("transaction_id", "first.*")
    )


def encode(payments_df: DataFrame, restamp: bool = False) -> DataFrame:
    """Serialize each payment as a keyed JSON message with all its columns and the ingestion time.

    Missing or unparseable numbers are omitted rather than written as 0. ``restamp`` assigns each
    payment a new id and the current timestamp, so load tests can replay old payments as new ones.
    """
    dtypes = dict(payments_df.dtypes)
    double_columns = [
        name
        for name, dtype in dtypes.items()
        if "double" in (dtype, PAYLOAD_SCHEMA.get(name))
    ]
    payments_df = with_columns(
        payments_df,
        **{
            name: finite_or_null(as_double(f"`{name}`", dtypes[name]))
            for name in double_columns
        },
    )
    payments_df = with_columns(
        payments_df, ingestion_time=f"unix_micros(current_timestamp()) / {SECOND}D"
    )
    if restamp:
        now_expr = "string(convert_timezone('UTC', localtimestamp()))"
        payments_df = with_columns(
            payments_df, transaction_id="uuid()", timestamp=now_expr
        )
    return payments_df.select(
        *aliased_columns(
            message_key="nullif(transaction_id, '')", message_value="to_json(struct(*))"
        )
    )


def assign_offsets(messages_df: DataFrame, earlier: DataFrame) -> DataFrame:
    """Assign shards and offsets to keyed messages for a file-based topic that contains the ``earlier`` records.

    Each Spark partition maps to one shard and continues from its last offset, so the messages are not shuffled.
    """
    sharded_df = with_columns(
        messages_df,
        shard="bigint(spark_partition_id())",
        place=ROW_INDEX_IN_PARTITION,
        received_at="current_timestamp()",
    )
    # One row per existing shard, so this is small enough to broadcast.
    next_offsets_df = earlier.groupBy("shard").agg(
        *aliased_columns(next_offset="max(message_offset) + 1")
    )
    sharded_df = sharded_df.join(broadcast(next_offsets_df), "shard", "left")
    return with_columns(
        sharded_df, message_offset="coalesce(next_offset, 0) + place"
    ).selectExpr(*MESSAGES_SCHEMA)
