"""Normalize chat and instruction records of different layouts into a list of turns, using only built-in functions.

A record's *fingerprint* is a hash of its nested field paths, such as ``messages[].role``. Each distinct
fingerprint is resolved once to the most specific matching layout, whose declarative mapping produces
the turns. Supporting another dataset only requires declaring a new ``Layout``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from depotlens.llm.columns import restore_columns, stash_columns, text_or_empty
from depotlens.llm.nested_values import NULL_SUFFIX, Value
from depotlens.operators.frames import column, materialize, with_computed
from depotlens.operators.joins import join_lookup

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A single turn whose text is the values of ``fields`` (dotted paths), joined by blank lines.

    The first field is required unless the turn is optional. An optional turn is omitted when its text is empty.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have for this part to apply."""
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Value) -> Column:
        """Extract the turn from a record, as an array of at most one element."""
        text = concat_ws(
            "\n\n", *[nullif(record.at(path).text(), lit("")) for path in self.fields]
        )
        turns = array(_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per object in the array at ``path``. Role names missing from ``roles`` pass through unchanged.

    If ``part`` is set, a message's text may be an array of objects, whose ``part`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part: str | None = None

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have for this part to apply."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Value) -> Column:
        """Extract the array of turns from a record."""
        return coalesce(record.at(self.path).map_items(self._turn), array())

    def _turn(self, message: Value) -> Column:
        role = message.at(self.role).text()
        text = message.at(self.text).text()
        if self.roles:
            role = coalesce(
                map_from_arrays(lit(list(self.roles)), lit(list(self.roles.values())))[
                    role
                ],
                role,
            )
        if self.part:
            parts = message.at(self.text).map_items(
                lambda item: item.at(self.part).text()
            )
            text = coalesce(array_join(parts, ""), text)
        return _turn(role, text)


@dataclass(frozen=True)
class Layout:
    """A named conversation format, defined by the ordered parts that produce its turns."""

    name: str
    parts: Sequence[Turn | TurnList]

    def required_paths(self) -> list[str]:
        """Return the field paths a record must have to match this layout. Extra paths are allowed."""
        return [path for part in self.parts for path in part.required_paths()]


_SYSTEM = Turn("system", ["system", "system_prompt"], optional=True)
LAYOUTS = (
    Layout("messages", [_SYSTEM, TurnList("messages", "role", "content", part="text")]),
    Layout(
        "speakers",
        [
            _SYSTEM,
            TurnList(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "context",
        [
            _SYSTEM,
            Turn("user", ["instruction", "context"]),
            Turn("assistant", ["response"]),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "question", [_SYSTEM, Turn("user", ["question"]), Turn("assistant", ["answer"])]
    ),
)


def normalize_turns(
    records: DataFrame, source_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns derived from the JSON string or struct in ``source_col``.

    The matching layout with the most required paths is chosen, with ties broken by order. A struct's schema may be
    the union of several layouts, so fully populated layouts take precedence over partially populated ones.
    Fingerprints cover paths down to the depth of the deepest layout. A null role or text becomes an empty string.
    Null, malformed and unmatched records are kept, with a null layout and null turns. Duplicate rows are each
    converted, and output columns replace existing columns of the same name. Strings in a struct may have any length,
    but JSON that is too long to parse fails the job.
    """
    df = stash_columns(records, record=column(source_col))
    source_value = Value.of(col("record"), df.schema["record"].dataType)
    required = [path for layout in layouts for path in layout.required_paths()]
    depth = 1 + max(
        (path.count(".") + path.count("[]") for path in required), default=0
    )
    df = with_computed(df, {"record": source_value.column})
    record = Value(col("record"), source_value.kind)
    keyed_df = with_computed(df, {"paths": record.paths(depth)}).withColumn(
        "fingerprint", xxhash64("paths")
    )
    schemas_df = keyed_df.select("fingerprint", "paths").distinct()
    lookup_df = materialize(
        schemas_df.select(
            "fingerprint", _detect_layout(col("paths"), layouts).alias("layout")
        )
    )

    joined_df = join_lookup(keyed_df.drop("paths"), lookup_df, "fingerprint", "left")
    turns_by_layout = [
        when(
            col("layout") == layout.name,
            concat(*[part.turns(record) for part in layout.parts]),
        )
        for layout in layouts
    ]
    turns = coalesce(*turns_by_layout, lit(None).cast(TURNS_TYPE))
    return restore_columns(
        joined_df.withColumn("turns", turns), "fingerprint", "layout", "turns"
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into one ``(conv_id, turns)`` row per conversation.

    Duplicates are kept. Turns are sorted by ``turn`` (nulls last), then by role and text, where nulls become empty
    strings. Rows with a null ``conv_id`` form one conversation. Each conversation must fit in a single array value.
    """
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    ordered = sort_array(
        collect_list(
            struct(col("turn").isNull(), "turn", struct(role, text).alias("said"))
        )
    )
    return df.groupBy("conv_id").agg(ordered["said"].alias("turns"))


def _detect_layout(paths: Column, layouts: Sequence[Layout]) -> Column:
    declared_paths = transform(paths, lambda path: replace(path, lit(NULL_SUFFIX)))
    full_matches, partial_matches = [], []
    for layout in sorted(layouts, key=lambda layout: -len(layout.required_paths())):
        required = lit(layout.required_paths())
        is_declared = size(array_except(required, declared_paths)) == 0
        full_matches.append(when(size(array_except(required, paths)) == 0, layout.name))
        partial_matches.append(
            when(is_declared & arrays_overlap(required, paths), layout.name)
        )
    return coalesce(*full_matches, *partial_matches, lit(None).cast("string"))


def _turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
