"""Dotted-path access to nested records in typed columns or parsed JSON, using built-in Spark functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    lit,
    map_entries,
    octet_length,
    raise_error,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# A struct always has every field in its schema, so the paths of null fields are marked with this suffix.
NULL_SUFFIX = "=null"
# Maximum string length accepted by Spark's JSON parser, in UTF-16 code units.
JSON_STRING_LIMIT = 20_000_000
_JSON_STRING = r'("(?:[^"\\]|\\u....|\\.){0,200}+)(?:[^"\\]++|\\.)*+"'


@dataclass(frozen=True)
class Value:
    """A column and its data type. For a variant, ``place`` is the JSON path of the referenced value."""

    column: Column
    kind: DataType
    place: str = "$"

    @classmethod
    def of(cls, record: Column, data_type: DataType) -> "Value":
        """Wrap a typed record as is, or parse a JSON string into a variant. Malformed JSON becomes null.

        Valid JSON that exceeds the parser's length limit fails the job, to avoid silent data loss.
        """
        if not isinstance(data_type, StringType):
            return cls(record, data_type)
        truncated = try_parse_json(regexp_replace(record, _JSON_STRING, '$1"'))
        is_too_long = (octet_length(record) > JSON_STRING_LIMIT) & truncated.isNotNull()
        error = raise_error(
            "a record is too long for the JSON parser; pass the records as a struct column"
        )
        return cls(
            coalesce(try_parse_json(record), when(is_too_long, error)), VariantType()
        )

    def at(self, path: str) -> "Value":
        """Return the field at a dotted path, or a null value if it does not exist."""
        name, _, rest = path.partition(".")
        match self.kind:
            case VariantType():
                return Value(self.column, self.kind, f"{self.place}.{path}")
            case StructType() if name in self.kind.names:
                field = Value(self.column[name], self.kind[name].dataType)
            case MapType(keyType=StringType()):
                field = Value(self.column[name], self.kind.valueType)
            case _:
                field = Value(lit(None).cast("string"), StringType())
        return field.at(rest) if rest else field

    def text(self) -> Column:
        """Return the value as a string. Nested values are serialized to JSON, and null becomes an empty string."""
        match self.kind:
            case VariantType():
                text = try_variant_get(self.column, self.place, "string")
            case StructType() | MapType() | ArrayType():
                text = to_json(self.column)
            case _:
                text = self.column.cast("string")
        return coalesce(text, lit(""))

    def map_items(self, func: Callable[["Value"], Column]) -> Column:
        """Apply ``func`` to each array element. Return null if the value is not an array."""
        match self.kind:
            case VariantType():
                items, element_type = (
                    try_variant_get(self.column, self.place, "array<variant>"),
                    self.kind,
                )
            case ArrayType():
                items, element_type = self.column, self.kind.elementType
            case _:
                items, element_type = lit(None).cast("array<string>"), StringType()
        return transform(items, lambda item: func(Value(item, element_type)))

    def paths(self, depth: int) -> Column:
        """Return the sorted, distinct paths of a record's fields and arrays, up to ``depth``. ``a[].b`` has depth 3."""
        return sort_array(
            array_distinct(self._paths_below(lit(None).cast("string"), depth))
        )

    def _paths_below(self, path: Column, depth: int) -> Column:
        def get_paths(
            value: Column, data_type: DataType, prefix: Column, null_suffix: str = ""
        ) -> Column:
            subpaths = Value(value, data_type)._paths_below(prefix, depth - 1)
            return when(
                value.isNull(), array(concat(prefix, lit(null_suffix)))
            ).otherwise(array_append(subpaths, prefix))

        match self.kind if depth else None:
            case VariantType():
                return _variant_paths(self.column, path, depth)
            case StructType(fields=fields):
                children = [
                    (self.column[f.name], f.dataType, _field_path(path, f.name))
                    for f in fields
                ]
                path_arrays = array(
                    *[get_paths(*child, NULL_SUFFIX) for child in children]
                )
            case MapType(valueType=data_type):
                entries = map_entries(self.column)
                path_arrays = transform(
                    entries,
                    lambda entry: get_paths(
                        entry["value"], data_type, _field_path(path, entry["key"])
                    ),
                )
            case ArrayType(elementType=data_type):
                path_arrays = transform(
                    self.column,
                    lambda item: get_paths(item, data_type, _array_path(path)),
                )
            case _:
                return array().cast("array<string>")
        return coalesce(flatten(path_arrays), array())


def _variant_paths(record: Column, path: Column, depth: int) -> Column:
    """Find a variant's paths by breadth-first traversal, since it has no schema to follow."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    _field_path(path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                try_variant_get(value, "$", "array<variant>"),
                lambda x: make_node(_array_path(path), x),
            ),
            array(),
        )

    def append_level(levels: Column, _: Column) -> Column:
        return array_append(
            levels, flatten(transform(element_at(levels, -1), get_children))
        )

    levels = aggregate(
        sequence(lit(1), lit(depth)),
        array(array(make_node(path, record))),
        append_level,
    )
    return flatten(F.slice(levels, 2, depth))["path"]


def _field_path(path: Column, name: Column | str) -> Column:
    return concat_ws(".", path, lit(name).cast("string"))


def _array_path(path: Column) -> Column:
    return concat_ws("", path, lit("[]"))
