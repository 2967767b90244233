"""Read and write Parquet and CSV tables with explicit schemas."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from sessionlens.functions.csv_fields import parse_field_keep_empty, split_raw_fields
from sessionlens.operators.ranking import number_across_partitions
from sessionlens.runtime import with_codegen_barrier, materialize
from sessionlens.schemas import (
    INPUT_TABLES,
    LABELLED_SESSIONS_SCHEMA,
    REQUIRED_COLUMNS,
    VALUE_COLUMNS,
)
from sessionlens.sources import files
from sessionlens.sources.csv_records import has_quoted_line_breaks, read_records

FILE_FORMATS = ("parquet", "csv")

# RFC 4180 quoting with whitespace preserved. An empty field is null; "" is an empty string.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark only distinguishes "" from an empty field if one of them maps to a unique sentinel value.
_MARKER = uuid.uuid4().hex


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` from ``<input_dir>/<name>.parquet`` or ``.csv``.

    The path may be a single file or a directory. Raises ``ValueError`` if a column is missing.
    """
    path = _resolve_input_path(spark, input_dir, name)
    schema = INPUT_TABLES[name]
    if path.endswith(".csv"):
        return read_csv_export(spark, path, schema)
    _require_columns(path, schema, spark.read.parquet(path).columns)
    return spark.read.schema(schema).parquet(path)


def read_raw_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table as stored, without enforcing its declared schema."""
    path = _resolve_input_path(spark, input_dir, name)
    return _read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def read_logs(spark: SparkSession, input_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read session logs, keyed by split name: 'train', 'test' or 'holdout'."""
    return {name: read_input(spark, input_dir, f"{name}_sessions") for name in names}


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a common header and cast them to ``schema``.

    Columns are matched by name, case-insensitively, and extra columns are dropped. Empty fields and
    unparseable numbers become null, while ``""`` is an empty string. If a log has no ``session_id``
    column, the zero-based row index is used, with files ordered by name.

    Quoted values may contain line breaks, and large files are still split across tasks. The read
    fails on a record with the wrong field count, an unparseable id, or mismatched headers. Use
    ``raw_lines`` to load such files and quarantine their malformed records.
    """
    raw_df = _read_csv(
        spark, path, "session_id" if "session_id" in schema.names else None
    )
    _require_columns(path, schema, raw_df.columns)
    # Spark only validates the field count when it parses every column, which the barrier forces.
    raw_df = with_codegen_barrier(
        raw_df.toDF(*(name.lower() for name in raw_df.columns))
    )
    typed_df = raw_df.select(*map(_cast_field, schema))
    for name in set(schema.names) & set(REQUIRED_COLUMNS):
        error_msg = f"{path} has a row without a readable {name}"
        typed_df = typed_df.filter(
            F.assert_true(F.col(name).isNotNull(), error_msg).isNull()
        )
    return typed_df


def read_numbered_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled CSV log that has no key, adding a one-based ``record_no`` in file order."""
    sessions_df = read_csv_export(spark, path, LABELLED_SESSIONS_SCHEMA)
    return sessions_df.select(
        (F.col("session_id") + 1).alias("record_no"), *VALUE_COLUMNS
    )


def _resolve_input_path(spark: SparkSession, input_dir: str, name: str) -> str:
    for file_format in FILE_FORMATS:
        if files.exists(spark, path := f"{input_dir}/{name}.{file_format}"):
            return path
    raise FileNotFoundError(f"{input_dir} holds neither {name}.parquet nor {name}.csv")


def _require_columns(
    path: str, schema: StructType, actual_columns: Sequence[str]
) -> None:
    if missing := [
        name for name in schema.names if name not in map(str.lower, actual_columns)
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _read_csv(
    spark: SparkSession, path: str, index_col: str | None = None
) -> DataFrame:
    """Read all columns as strings, adding a zero-based ``index_col`` if requested and absent."""
    if has_quoted_line_breaks(spark, path):
        return _read_csv_records(spark, path, index_col)
    raw_df = _read_csv_lines(spark, path)
    needs_index = index_col and index_col not in map(str.lower, raw_df.columns)
    return _with_row_position(raw_df, index_col) if needs_index else raw_df


def _read_csv_records(
    spark: SparkSession, path: str, index_col: str | None
) -> DataFrame:
    fields = F.col("fields")
    is_header = F.col("line_no") == 1
    records_df = read_records(spark, path).withColumn(
        "fields", split_raw_fields(F.col("line"))
    )
    headers = (
        records_df.filter(is_header)
        .select(F.transform(fields, parse_field_keep_empty))
        .distinct()
        .take(2)
    )
    if len(headers) != 1 or (header := headers[0][0]) is None:
        raise ValueError(f"the files of {path} do not share one readable CSV header")
    error_msg = F.format_string("MALFORMED record %d of %s", "line_no", "file_name")
    is_valid = F.assert_true(F.array_size(fields) == len(header), error_msg).isNull()
    columns = [
        parse_field_keep_empty(fields[i]).alias(name or f"_c{i}")
        for i, name in enumerate(header)
    ]
    if index_col and index_col not in map(str.lower, filter(None, header)):
        columns.append((F.col("line_id") - F.col("file_no") - 1).alias(index_col))
    # Jobs scan a log several times, so materialize it to assemble and parse the records only once.
    return materialize(
        with_codegen_barrier(records_df.filter(~is_header))
        .filter(is_valid)
        .select(*columns)
    )


def _read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    strict_options = {"enforceSchema": False, "mode": "FAILFAST", "emptyValue": _MARKER}
    reader = spark.read.options(**_CSV_DIALECT, **strict_options)
    names = reader.csv(path).columns
    # Spark generates names like "_c0" for unnamed columns, which would then fail header validation.
    header = ["" if name == f"_c{i}" else name for i, name in enumerate(names)]
    return reader.csv(
        path, StructType([StructField(n, StringType()) for n in header])
    ).toDF(*names)


def _with_row_position(scan_df: DataFrame, index_col: str) -> DataFrame:
    split_key = F.format_string(
        "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    row_id = F.monotonically_increasing_id().alias("_slot")
    return number_across_partitions(
        materialize(scan_df.select("*", split_key.alias("_part"), row_id)), index_col
    )


def _cast_field(field: StructField) -> Column:
    text = F.replace(F.col(field.name).cast("string"), F.lit(_MARKER))
    if isinstance(field.dataType, IntegralType):
        # Integer columns that contain nulls are often exported as floats, e.g. "3.0".
        text = F.regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(field.dataType).alias(field.name)


def write_output(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write a new version of the job output ``name``, superseding any previous version.

    Each run writes a new directory such as ``<output_dir>/<name>/000000002-csv``, and readers use
    the latest completed one. This makes the replacement atomic: a run that fails midway leaves the
    previous version current, and no existing files are deleted.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    options = {**_CSV_DIALECT, "lineSep": "\n"} if file_format == "csv" else {}
    with files.write_new_version(
        df.sparkSession, f"{output_dir}/{name}", file_format
    ) as path:
        df.write.save(path, file_format, partitionBy=partition_by, **options)


def get_current_output_dir(
    spark: SparkSession, output_dir: str, name: str
) -> files.VersionedDir:
    """Return the directory of an output's latest version. Its label is the file format."""
    return files.get_latest_version(spark, f"{output_dir}/{name}")


def read_output(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an output back losslessly. CSV outputs need ``schema`` to restore column types."""
    version = get_current_output_dir(spark, output_dir, name)
    lossless_options = {"lineSep": "\n", "multiLine": True, "nullValue": _MARKER}
    options = {**_CSV_DIALECT, **lossless_options} if version.label == "csv" else {}
    return spark.read.load(version.path, version.label, schema, **options)


def store_output(
    df: DataFrame,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> DataFrame:
    """Write an output and read it back, so that downstream steps start from the written files."""
    write_output(df, output_dir, name, file_format, partition_by)
    return read_output(df.sparkSession, output_dir, name, df.schema)
