"""Read the labelled dataset from a Parquet table or from CSV files with a header row."""

import csv
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    size,
    split,
    when,
)

from tillguard.errors import InputError
from tillguard.functions.expressions import with_columns, prevent_inlining
from tillguard.functions.parsing import finite_or_null, parse_double, parse_int
from tillguard.schemas import DATASET_SCHEMA, DATASET_LINES_SCHEMA, LINEAGE_SCHEMA
from tillguard.sources.folders import Folder
from tillguard.sources.scratch import create_persistent_folder, stage
from tillguard.sources.tables import Table, read_as_written, require_columns

log = logging.getLogger(__name__)

# Columns required for training and scoring. The other dataset columns are optional.
REQUIRED_COLUMNS = tuple(
    name
    for name in DATASET_SCHEMA
    if name not in ("customer_id", "device_id", "ip_address")
)

_BYTE_ORDER_MARK = "\ufeff"

# Matches a comma and the following field. Possessive quantifiers avoid a JVM stack overflow on very long fields.
_CSV_FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def _csv_field_expr(index: int, dtype: str) -> str:
    field_expr = f"get(cells, {index})"
    if dtype == "double":
        return finite_or_null(parse_double(field_expr))
    return parse_int(field_expr) if dtype == "int" else f"nullif({field_expr}, '')"


def parse_lines(
    lines_df: DataFrame, header: Sequence[str] = tuple(DATASET_SCHEMA)
) -> DataFrame:
    """Parse the CSV ``line`` column, adding an ``accepted`` flag and one typed column per header name.

    Empty lines and repeated headers are skipped. A line with the wrong field count or malformed
    quoting is rejected and all its fields are null; an unparseable number nulls only that field.
    Spark's CSV reader cannot distinguish these two cases, so the fields are split manually.
    """
    quoted_split_expr = (
        f"regexp_extract_all(concat(',', line), r'{_CSV_FIELD_PATTERN}')"
    )
    unquote_expr = """if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    split_df = with_columns(
        lines_df.filter(~col("line").isin("", ",".join(header))),
        cut=f"""if(contains(line, '"'), {quoted_split_expr}, split(line, ','))""",
    )
    fields_expr = f"""CASE
        WHEN size(cut) != {len(header)} THEN NULL
        WHEN NOT contains(line, '"') THEN cut
        WHEN array_join(cut, ',') = line THEN transform(cut, cell -> {unquote_expr})
    END"""
    typed_df = split_df.select(
        "*", prevent_inlining(expr(fields_expr)).alias("cells")
    ).selectExpr(
        *lines_df.columns,
        "cells IS NOT NULL",
        *(
            _csv_field_expr(index, DATASET_SCHEMA.get(name, "string"))
            for index, name in enumerate(header)
        ),
    )
    return typed_df.toDF(*lines_df.columns, "accepted", *header)


def parse_files(spark: SparkSession, location: str, needed: Sequence[str]) -> DataFrame:
    """Apply ``parse_lines`` to a CSV file, or to a folder of CSV files that share the same header."""
    folder = Folder(spark, location)
    if not folder.names():
        raise InputError(f"there is no dataset at {location}")
    raw_df = spark.read.text(folder.pattern, recursiveFileLookup=True)
    line = expr(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM value)")
    first_row = raw_df.filter("_metadata.file_block_start = 0").select(line).first()
    header_line = first_row[0] if first_row else ""
    header = next(csv.reader([header_line]))
    require_columns(header, needed, location)
    # Fields are mapped by position, so a file with a different header must raise an error.
    header_match_count = size(array_intersect(split(line, '[,"]'), lit(header)))
    is_mismatched_header = line.contains(header[0]) & (
        header_match_count > len(header) // 2
    )
    header_error = raise_error(
        expr("concat(_metadata.file_name, ' has another header: ', value)")
    )
    lines_df = raw_df.filter(line != header_line).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name"),
        when(is_mismatched_header, header_error).otherwise(line).alias("line"),
    )
    return parse_lines(lines_df, header)


def _is_csv(spark: SparkSession, location: str) -> bool:
    names = Folder(spark, location).names()
    if not names:
        raise InputError(f"there is no dataset at {location}")
    return any(".csv" in name.lower() for name in names)


def require_dataset(
    spark: SparkSession, location: str, needed: Sequence[str] = REQUIRED_COLUMNS
) -> None:
    """Validate that the dataset exists and has the required columns, without reading data rows."""
    (parse_files if _is_csv(spark, location) else read_as_written)(
        spark, location, needed
    )


def read_dataset(
    spark: SparkSession,
    location: str,
    needed: Sequence[str] = REQUIRED_COLUMNS,
    quarantine: str | None = None,
) -> DataFrame:
    """Read payments from Parquet, or from ``*.csv`` files, which are parsed once and staged.

    Malformed CSV lines overwrite the ``quarantine`` table, which defaults to a new folder under
    ``spark.checkpoint.dir``. A warning reports their count and location.
    """
    if not _is_csv(spark, location):
        payments_df = read_as_written(spark, location, needed).drop(*LINEAGE_SCHEMA)
        has_string_label = ("is_fraud", "string") in payments_df.dtypes
        return (
            with_columns(payments_df, is_fraud=parse_double("is_fraud"))
            if has_string_label
            else payments_df
        )

    lines_df = stage(
        with_columns(
            parse_files(spark, location, needed), line="if(accepted, NULL, line)"
        )
    )
    total_count, malformed_count = lines_df.selectExpr(
        "count(*)", "count_if(NOT accepted)"
    ).first()
    if malformed_count or quarantine:
        quarantine = (
            quarantine or create_persistent_folder(spark, "broken-lines").location
        )
        Table(spark, quarantine, DATASET_LINES_SCHEMA).replace(
            lines_df.filter("NOT accepted")
        )
    if malformed_count:
        log.warning(
            "%d of the %d lines of %s are broken and were set aside in %s",
            malformed_count,
            total_count,
            location,
            quarantine,
        )
    return lines_df.filter("accepted").drop(*LINEAGE_SCHEMA, "line", "accepted")
