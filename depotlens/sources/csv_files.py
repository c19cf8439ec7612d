"""Read and write CSV files with headers, applying declared types by column name."""

import logging
import os
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    from_csv,
    inline,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from depotlens.errors import MalformedFileError
from depotlens.functions.csv_text import (
    closes_field,
    has_unbalanced_quotes,
    infer_column_type,
    null_if_missing,
    opens_field,
    split_record,
    strip_carriage_return,
)
from depotlens.operators.frames import column, literal_frame, union_all, with_computed
from depotlens.sources import files
from depotlens.sources.compression import get_text_write_options
from depotlens.sources.csv_records import read_records

CsvPaths = str | os.PathLike | Sequence[str | os.PathLike]
"""One or more files, directories or globs. Column order may differ between files."""

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the parser would also treat NUL as an escape character and drop it.
_STRICT_DIALECT = {
    **_DIALECT,
    "unescapedQuoteHandling": "RAISE_ERROR",
    "charToEscapeQuoteEscaping": '"',
}
# from_csv treats U+FFFF as a record terminator, so it is escaped before parsing and restored afterwards.
_ESCAPES = [("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1")]
_RAW_RECORD = "_raw_record"

logger = logging.getLogger(__name__)


class _FileGroup(NamedTuple):
    """Files that share a header and can be read with the same options."""

    paths: list[str]
    spans_lines: bool
    needs_regrouping: bool
    """True if a multiline file is too large for one task, the quotes may be unbalanced, or stripping a trailing
    carriage return from the last field is unsafe because it is part of the value or terminates a blank line."""


def read_csv(
    spark: SparkSession,
    paths: CsvPaths,
    schema: StructType,
    *,
    infer_types: bool = False,
    pad_short: bool = False,
) -> DataFrame:
    """Read CSV files with headers into a DataFrame.

    Declared columns come first and are cast to their schema types. Other columns stay strings unless ``infer_types``
    is set, which infers their narrowest types at the cost of an extra scan. Missing-value markers become null.
    Each record may end in LF or CRLF. Large files are parsed in parallel even with multiline records, although
    non-splittable formats such as gzip are still decompressed by a single task.

    Paths that match no files are skipped with a warning; if none match, the result is empty with the declared
    schema. An unclosed quote at the end of a file raises ``MalformedFileError``. Any other malformed record, or text
    in a numeric column, fails the job, except that ``pad_short`` pads missing trailing fields with nulls.
    """
    dfs = []
    for path in as_path_list(paths):
        if files.glob_exists(spark, path):
            dfs += [
                _read_as_text(spark, group, pad_short)
                for group in _group_files_by_layout(spark, path)
            ]
        else:
            logger.warning("no file at %s; going on without its rows", path)
    if not dfs:
        return literal_frame(spark, [], schema)
    raw_df = union_all(dfs)
    types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name in raw_df.columns
    }
    undeclared = [name for name in raw_df.columns if name not in types]
    types |= dict.fromkeys(undeclared, "string")
    if infer_types and undeclared:
        inferred = raw_df.agg(
            *[
                infer_column_type(null_if_missing(column(name)), count("*"))
                for name in undeclared
            ]
        )
        types |= zip(undeclared, inferred.first(), strict=True)
    return raw_df.select(*[_cast_column(name, dtype) for name, dtype in types.items()])


def as_path_list(paths: CsvPaths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    return (
        [os.fspath(paths)]
        if isinstance(paths, str | os.PathLike)
        else list(map(os.fspath, paths))
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new directory as CSV with headers, readable by ``read_csv``. Large outputs are gzipped."""
    df.write.options(**_DIALECT, **get_text_write_options(df), quoteAll=True).csv(
        folder
    )


def _group_files_by_layout(spark: SparkSession, path: str) -> list[_FileGroup]:
    """Check the quoting of the files at a path and group them by header and read strategy.

    Spark's CSV reader needs the same header in all files and cannot split a file with multiline records across
    tasks. A plain-text scan detects the lines that appear to open or close a multiline quoted field.
    Collecting the result is safe: its size depends only on the file names, which Spark has already listed.
    """
    is_first = col("block_start") == 0
    has_transition = col("n_crossings") > 0
    last_closes = coalesce(
        max_by("last_closes", when(has_transition, col("block_start"))), lit(True)
    )
    is_multiline = bool_or(has_transition) | bool_or("inner_return")
    is_balanced = (F.sum("n_crossings") % 2 == 0) & last_closes
    is_split = bool_or(~is_first)
    is_large = (
        col("file_size")
        > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    block_stats = _scan_blocks(spark, path)
    file_stats = block_stats.groupBy("file_path", "file_size").agg(
        first(
            when(is_first, struct("first_line", "has_return")), ignorenulls=True
        ).alias("header"),
        is_multiline.alias("spans"),
        (
            is_multiline & (is_split | is_large | bool_or("unclear_return"))
            | ~is_balanced
        ).alias("regroup"),
        when(is_large & ~is_split, col("file_path")).alias("unsplit"),
    )
    layouts = file_stats.groupBy("header", "spans", "regroup").agg(
        sort_array(collect_list("file_path")).alias("files"),
        F.min("unsplit").alias("unsplit"),
    )
    groups = []
    for layout in layouts.collect():
        if layout.unsplit:
            logger.warning(
                "%s cannot be split, so one task reads a whole large file",
                unquote(layout.unsplit),
            )
        groups.append(
            _FileGroup(
                list(map(_escape_glob, layout.files)), layout.spans, layout.regroup
            )
        )
    if not groups:
        raise MalformedFileError(f"{path} has no header line")
    return sorted(groups) if len(groups) > 1 else [groups[0]._replace(paths=[path])]


def _scan_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Return the first-line hash and the quote and carriage return statistics for each file block.

    All aggregates are numeric or boolean. Any other type would force a sort-based aggregation over all lines.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("serial"),
        "value",
    )
    raw = col("value")
    line = strip_carriage_return(raw)
    # The lowest bit encodes whether the line closes a quoted field.
    transition = when(
        has_unbalanced_quotes(line), 2 * col("serial") + closes_field(line).cast("int")
    )
    # Multiline headers can differ after the first line, so include the file path in their hash.
    header_hash = xxhash64(raw, when(opens_field(line), col("file_path")))
    blocks = lines.withColumn("crossing", transition).groupBy(
        "file_path", "file_size", "block_start"
    )
    return blocks.agg(
        first(header_hash).alias("first_line"),
        first(raw.endswith("\r")).alias("has_return"),
        count("crossing").alias("n_crossings"),
        (F.max("crossing") % 2 == 1).alias("last_closes"),
        bool_or(line.contains("\r")).alias("inner_return"),
        bool_or(line.endswith('\r"') | (raw == "\r")).alias("unclear_return"),
    )


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(uri))


def _read_as_text(spark: SparkSession, group: _FileGroup, pad_short: bool) -> DataFrame:
    records = read_records(spark, group.paths) if group.needs_regrouping else None
    options = {**_STRICT_DIALECT, "multiLine": group.spans_lines}
    if group.spans_lines:
        # Line separator auto-detection would also normalize line endings inside quoted fields.
        options["lineSep"] = "\n"
    df = spark.read.options(**options, mode="FAILFAST", enforceSchema=False).csv(
        group.paths
    )
    if not df.columns or "\r" in ",".join(df.columns)[:-1]:
        raise MalformedFileError(
            f"{group.paths[0]} has no header line that ends in a line feed"
        )
    raw_schema = StructType([*df.schema, StructField(_RAW_RECORD, StringType())])
    if records is not None:
        parsed_df = _parse_records(records, raw_schema if pad_short else df.schema)
        parsed_df = (
            _fail_on_extra_fields(parsed_df, df.columns) if pad_short else parsed_df
        )
        return parsed_df.toDF(*df.columns[:-1], df.columns[-1].removesuffix("\r"))
    if pad_short:
        padded_df = spark.read.options(
            **options, columnNameOfCorruptRecord=_RAW_RECORD
        ).csv(group.paths, raw_schema)
        df = _fail_on_extra_fields(padded_df, df.columns)
    if group.spans_lines:
        last = df.columns[-1]
        df = df.withColumn(last, strip_carriage_return(column(last))).withColumnRenamed(
            last, last.removesuffix("\r")
        )
    return df


def _parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV records. A field count mismatch fails the job unless the schema has a corrupt-record column."""
    mode = "PERMISSIVE" if _RAW_RECORD in schema.names else "FAILFAST"
    options = {
        **_STRICT_DIALECT,
        "header": False,
        "mode": mode,
        "columnNameOfCorruptRecord": _RAW_RECORD,
    }
    record, fields = col("record"), [col("fields")[name] for name in schema.names]
    for char, escaped in _ESCAPES:
        record = replace(record, lit(char), lit(escaped))
    for char, escaped in reversed(_ESCAPES):
        fields = [replace(field, lit(escaped), lit(char)) for field in fields]
    parsed_df = with_computed(
        records, {"fields": from_csv(record, schema.toDDL(), options)}
    )
    return parsed_df.select(*fields).toDF(*schema.names)


def _fail_on_extra_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on records with too many fields.

    PERMISSIVE mode pads short records and truncates long ones, keeping the raw text in both cases.
    """
    raw = col(_RAW_RECORD)
    is_valid = raw.isNull() | (
        size(split_record(regexp_replace(raw, r"\r?\n\z", ""))) <= len(columns)
    )
    error = raise_error(concat(lit("MALFORMED record: "), raw))
    return df.select(
        inline(array(when(is_valid, struct(*map(column, columns))).otherwise(error)))
    )


def _cast_column(name: str, dtype: str) -> Column:
    text = null_if_missing(column(name))
    if dtype == "string":
        return text.alias(name)
    error = raise_error(
        concat(lit(f"{name} must hold {dtype} values, not '"), text, lit("'"))
    )
    if dtype in ("int", "bigint"):
        value = coalesce(regexp_replace(text, r"\.0*\z", "").try_cast(dtype), error)
    else:
        value = coalesce(text.try_cast(dtype), error)
    return when(lower(trim(text)) != "nan", value).alias(name)
