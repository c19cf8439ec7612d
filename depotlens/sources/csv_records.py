"""Reassemble the lines of large CSV files into records so that multiline files can be parsed in parallel.

A task that starts mid-file cannot know whether it is inside a quoted field, but it can compute each line's final quote
state for both initial states (outside and inside). These transitions are composed over the lines of each block, then
over the blocks of each file as a prefix scan, which gives the actual initial state of every block.
Continuation lines are then reassigned to the block where their record starts, so blocks contain only complete records.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from depotlens.errors import MalformedFileError
from depotlens.functions.csv_text import ends_record, opens_field, strip_carriage_return
from depotlens.operators.frames import materialize, materialize_with_metrics

# Cap the lines per block so that a non-splittable compressed file is still distributed across tasks.
MOST_BLOCK_LINES = 100_000
_BLOCK = ["file", "block"]


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the raw text of each ``record`` in the files, skipping headers and blank lines.

    Line endings inside quotes are preserved. An unclosed quote at the end of a file raises ``MalformedFileError``.
    """
    line = strip_carriage_return(col("value"))
    # Materialize the lines because block boundaries may differ between scans.
    raw_df = materialize(
        spark.read.text(paths, lineSep="\n").select(
            "_metadata.file_path",
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("serial"),
            "value",
            (line == "").alias("is_blank"),
            opens_field(line).alias("from_outside"),
            (~ends_record(line)).alias("from_inside"),
        )
    )
    lines = raw_df.withColumn(
        "block", struct("start", expr(f"serial div {MOST_BLOCK_LINES}").alias("part"))
    )
    is_continuation = col("first_end").isNull() | (col("serial") <= col("first_end"))
    target_block = coalesce(when(is_continuation, col("opened_in")), "block")
    assigned_df = lines.join(_find_block_starts(lines), _BLOCK, "left").withColumn(
        "home", target_block
    )

    window = Window.partitionBy("file", "home").orderBy("block", "serial")
    record_lines = _compose_quote_transitions(assigned_df, window).filter(
        "from_outside OR NOT is_blank"
    )
    record_no = count_if(~col("from_outside")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    text = array_join(
        sort_array(collect_list(struct("block", "serial", "value")))["value"], "\n"
    )
    return (
        record_lines.withColumns(
            {
                "record_no": record_no,
                "has_header": count_if("has_header").over(window) > 0,
            }
        )
        .filter("record_no > 0 OR NOT has_header")
        .groupBy("file", "home", "record_no")
        .agg(text.alias("value"))
        .select(line.alias("record"))
    )


def _find_block_starts(lines: DataFrame) -> DataFrame:
    """Return the blocks that start with a file header (``has_header``) or inside a quoted field. For the latter,
    ``opened_in`` is the block where the record starts and ``first_end`` is the line in this block, if any, that ends it.
    """
    transitions = lines.filter("from_outside OR NOT from_inside")
    summaries = (
        _compose_quote_transitions(
            transitions, Window.partitionBy(*_BLOCK).orderBy("serial")
        )
        .groupBy(*_BLOCK)
        .agg(
            *[
                max_by(name, "serial").alias(name)
                for name in ("from_outside", "from_inside")
            ],
            F.min(when(~col("from_inside"), col("serial"))).alias("first_end"),
        )
    )
    has_text = bool_or(~col("is_blank")).alias("has_text")
    blocks = (
        lines.groupBy("file_path", *_BLOCK)
        .agg(has_text)
        .join(summaries, _BLOCK, "left")
    )
    window = Window.partitionBy("file").orderBy("block")
    can_start_record = ~col("starts_inside") | col("first_end").isNotNull()
    opened_in = F.max(when(can_start_record, col("block"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_states = (
        _compose_quote_transitions(
            blocks.fillna({"from_outside": False, "from_inside": True}), window
        )
        .withColumn("starts_inside", lag("from_outside", default=False).over(window))
        .withColumn(
            "has_header", col("has_text") & (count_if("has_text").over(window) == 1)
        )
        .withColumns(
            {"opened_in": opened_in, "is_last": lead("block").over(window).isNull()}
        )
    )
    unclosed_file = F.min(when(col("is_last") & col("from_outside"), col("file_path")))
    block_states, metrics = materialize_with_metrics(
        block_states, unclosed=unclosed_file
    )
    if metrics["unclosed"]:
        raise MalformedFileError(
            f"{unquote(metrics['unclosed'])} has a quote that is never closed"
        )
    start_block = when(col("starts_inside"), col("opened_in")).alias("opened_in")
    return block_states.filter("starts_inside OR has_header").select(
        *_BLOCK, "has_header", start_block, "first_end"
    )


def _compose_quote_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``from_outside`` and ``from_inside`` (whether a row ends inside quotes) cumulative over the window.

    Each transition preserves the state, flips it or sets it to a constant. The cumulative state is therefore the last
    value set, adjusted by the parity of the flips since then.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    flips_df = transitions.withColumn(
        "n_flips", count_if(outside & ~inside).over(running)
    )
    last_set = last(
        when(outside == inside, outside.cast("int") + col("n_flips")), ignorenulls=True
    ).over(running)
    end_states = [
        (coalesce(last_set, lit(start_state)) + col("n_flips")) % 2 == 1
        for start_state in (0, 1)
    ]
    return flips_df.withColumns(
        {"from_outside": end_states[0], "from_inside": end_states[1]}
    ).drop("n_flips")
