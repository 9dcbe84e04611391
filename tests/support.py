"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillguard.model.encoding import Labels, ScalerStats
from tillguard.model.logistic import LogisticModel
from tillguard.plans.inputs import TABLES
from tillguard.plans.statements import statement
from tillguard.schemas import CATEGORICAL_FEATURES, TRANSACTIONS_SCHEMA
from tillguard.sources.folders import Folder

START = datetime(2025, 3, 7, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset):
    return START + timedelta(**offset)


def create_arrow_table(schema, rows):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_stored_df(spark, rows):
    """Create a transactions DataFrame, defaulting to sequential record IDs and insert times one second apart."""
    return create_df(spark, TRANSACTIONS_SCHEMA, make_stored_rows(rows))


def make_stored_rows(rows, first_id=1):
    return [
        {"record_id": n, "inserted_at": at(seconds=n), **row}
        for n, row in enumerate(rows, first_id)
    ]


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def list_files(folder):
    return sorted(file for file in Path(folder).rglob("*") if file.is_file())


def list_scratch_folders(spark):
    """Return the folder names of the tables currently staged in the checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return set(Folder(spark, checkpoint_dir).names())


def make_topic_record(offset, value, shard=0, **received_delta):
    """Build a topic record, serializing a dict value as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return {
        "message_offset": offset,
        "shard": shard,
        "received_at": at(**received_delta),
        "message_value": payload,
    }


def make_amount_model(midpoint=100.0, **model_kwargs):
    """Build a logistic model whose margin is the amount minus ``midpoint``."""
    scaler_stats = ScalerStats(means=[midpoint] + [0.0] * 15, stds=[1.0] * 16)
    labels = Labels(dict.fromkeys(CATEGORICAL_FEATURES, []))
    return LogisticModel(
        labels, scaler_stats, weights=[1.0] + [0.0] * 15, intercept=0.0, **model_kwargs
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def only(df):
    (row,) = collect_dicts(df)
    return row


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def evaluate(spark, expression, dtype, values):
    """Evaluate a SQL expression for each value, exposed as column ``x``."""
    df = create_df(spark, {"x": dtype}, [(value,) for value in values])
    return df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(folder, name):
    """Run the named SQL statement in DuckDB and return its rows as dicts."""
    return run_sql(folder, statement(name)).to_pylist()


def _sort_key(values):
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in values
    ]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    if not expected:
        return
    # Sort by float columns last so that rounding cannot change which rows are paired.
    columns = sorted(
        expected[0],
        key=lambda name: any(isinstance(row[name], float) for row in expected),
    )
    sorted_rows = [
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
