"""Render turns as training text with a loss mask, and parse that text back, using only built-in functions.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped by adding
a backslash after every ``<`` that is followed by zero or more backslashes and ``|``. Escaped text therefore cannot
contain a control string, all other text is unchanged, and removing the backslash restores the original.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    get,
    instr,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from depotlens.llm.columns import restore_columns, evaluate_once, stash_columns
from depotlens.operators.frames import with_computed

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Escape control strings so the text can be safely embedded in a turn."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def render(dialogues: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render ``turns``, an array of ``(role, text)``, into ``formatted`` and ``loss_spans`` columns.

    Each span is the zero-based ``start`` and the ``length`` of a ``trained_role`` text, in UTF-8 bytes to align with
    byte-level tokens. Roles are percent-encoded. A null role or text is treated as empty, and null turns yield nulls.
    """

    def format_turn(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        header = concat(lit(TURN_START), url_encode(role), lit("\n"))
        return struct(
            header.alias("head"),
            escape(text).alias("body"),
            (role == trained_role).alias("trained"),
        )

    def get_loss_span(turn: Column, end: Column) -> Column:
        length = octet_length(turn["body"])
        return when(
            turn["trained"],
            struct(
                (end - len(TURN_END) - length).alias("start"), length.alias("length")
            ),
        )

    df = with_computed(
        stash_columns(dialogues, turns=col("turns")),
        {"turns": transform("turns", format_turn)},
    )
    rendered_turns = transform(
        "turns", lambda turn: concat(turn["head"], turn["body"], lit(TURN_END))
    )
    end_offsets = _prefix_sums(
        transform(rendered_turns, lambda turn: octet_length(turn)), F.size("turns")
    )
    spans = array_compact(zip_with("turns", end_offsets, get_loss_span))
    output_cols = {"formatted": array_join(rendered_turns, ""), "loss_spans": spans}
    return restore_columns(with_computed(df, output_cols), *output_cols)


def parse_turns(formatted: Column) -> Column:
    """Parse rendered text back into an array of turns."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(turn, instr(turn, "\n") + 1)
        return struct(url_decode(role).alias("role"), unescape(text).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(formatted, lit(pattern), 1), parse_turn)


def masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            substring(data, span["start"] + 1, span["length"]).cast("string")
        )

    return evaluate_once(
        formatted.cast("binary"),
        lambda data: transform(loss_spans, lambda span: extract_span(data, span)),
    )


def _prefix_sums(numbers: Column, size: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one sum at a time would be quadratic in dialogue length."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    return aggregate(sequence(lit(0), F.length(F.bin(size)) - 1), numbers, add_shifted)
