"""Tests for reading the dataset from CSV files and tables. The malformed lines are synthetic."""

import gzip

import pytest

from tests.support import collect_dicts, collect_sorted_tuples, write_table
from tillguard.errors import InputError
from tillguard.jobs.ingest import ingest_csv_batch
from tillguard.schemas import DATASET_SCHEMA, DATASET_LINES_SCHEMA
from tillguard.sources.datasets import parse_files, read_dataset
from tillguard.sources.tables import Table

HEADER = ",".join(DATASET_SCHEMA)


def line(columns=DATASET_SCHEMA, **fields):
    return ",".join(fields.get(name, "") for name in columns)


def test_ingests_csv_directory_and_quarantines_malformed_lines(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    long_field = 'x""' * 50_000
    valid_lines = [
        line(transaction_id="a", device_id='"till ""7"", east"', amount_src=" 1e2 "),
        HEADER,
        "",
    ]
    malformed_lines = [line(transaction_id='"open'), line() + ",", "short"]
    (input_dir / "one.csv").write_text(
        "﻿" + "\r\n".join([HEADER, *valid_lines, *malformed_lines]), encoding="utf-8"
    )
    csv_text = "\n".join(
        [
            HEADER,
            line(
                transaction_id="b", device_id=f'"{long_field}"', amount_src='"1,250.00"'
            ),
        ]
    )
    (input_dir / "two.csv.gz").write_bytes(gzip.compress(csv_text.encode()))

    for _ in range(2):
        ingest_csv_batch(
            parse_files(spark, str(input_dir), list(DATASET_SCHEMA)),
            f"{tmp_path}/dataset",
            f"{tmp_path}/broken",
        )

    dataset_df = read_dataset(spark, f"{tmp_path}/dataset")
    assert dict(dataset_df.dtypes) == DATASET_SCHEMA
    assert collect_sorted_tuples(
        dataset_df, "transaction_id", "device_id", "amount_src"
    ) == [
        ("a", 'till "7", east', 100.0),
        ("b", 'x"' * 50_000, None),
    ]
    quarantined_df = Table(spark, f"{tmp_path}/broken", DATASET_LINES_SCHEMA).read()
    assert collect_sorted_tuples(quarantined_df, "file_name", "line") == sorted(
        ("one.csv", text) for text in malformed_lines
    )


def test_direct_csv_read_counts_and_quarantines_malformed_lines(
    spark, tmp_path, caplog
):
    (tmp_path / "data.csv").write_text(
        "\n".join([HEADER, line(transaction_id="a"), "short", '"open'])
    )
    for quarantine in (f"{tmp_path}/broken", None):
        assert (
            read_dataset(spark, f"{tmp_path}/data.csv", quarantine=quarantine).count()
            == 1
        )
        assert caplog.messages[-1].startswith("2 of the 3 lines")
        logged_path = caplog.messages[-1].rpartition(" in ")[2]
        assert collect_sorted_tuples(
            Table(spark, quarantine or logged_path, DATASET_LINES_SCHEMA).read(), "line"
        ) == [('"open',), ("short",)]


def test_columns_are_matched_by_header_name(spark, tmp_path):
    columns = ["username", *reversed(DATASET_SCHEMA)]
    (tmp_path / "data.csv").write_text(
        f"{','.join(columns)}\n{line(columns, username='Ana', is_fraud='1')}\n"
    )
    (row,) = collect_dicts(read_dataset(spark, str(tmp_path / "data.csv")))
    assert {name: value for name, value in row.items() if value is not None} == {
        "username": "Ana",
        "is_fraud": 1,
    }


def test_files_with_different_headers_fail(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f"{HEADER}\n{line()}\n")
    (tmp_path / "two.csv").write_text(
        f"{','.join(reversed(DATASET_SCHEMA))}\n{line()}\n"
    )
    with pytest.raises(Exception, match="has another header"):
        read_dataset(spark, str(tmp_path)).collect()


def test_missing_dataset_or_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(InputError, match="no dataset"):
        read_dataset(spark, str(tmp_path / "absent"))
    (tmp_path / "data.csv").write_text(HEADER.replace(",kyc_tier", ""))
    with pytest.raises(InputError, match="lacks the columns kyc_tier"):
        read_dataset(spark, str(tmp_path / "data.csv"))
    schema_without_label = {
        name: dtype for name, dtype in DATASET_SCHEMA.items() if name != "is_fraud"
    }
    table_path = write_table(tmp_path / "table.parquet", schema_without_label, [])
    with pytest.raises(InputError, match="lacks the columns is_fraud"):
        read_dataset(spark, table_path)
