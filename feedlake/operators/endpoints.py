"""Schema reconciliation for silver tables whose columns and nested types vary by endpoint."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from feedlake.functions.times import parse_timestamp
from feedlake.operators.tables import union_all

TIMESTAMP_FIELDS = ("published_at", "updated_at")

# The field to extract from each element when a list holds objects rather than plain strings.
LIST_VALUE_FIELDS = {"authors": "name", "events": "event_id", "launches": "launch_id"}


def union_endpoints(tables: Iterable[DataFrame]) -> DataFrame:
    """Union silver tables, keeping all columns and serializing nested ones to JSON strings."""
    return with_timestamps(union_all(map(nested_to_json, tables)), *TIMESTAMP_FIELDS)


def union_with_lists(tables: Iterable[DataFrame]) -> DataFrame:
    """Like ``union_endpoints``, but authors, events and launches become arrays of names or ids."""

    def flatten(table: DataFrame) -> DataFrame:
        types = {field.name: field.dataType for field in table.schema}
        array_cols = {
            name: _list_values(name, types.get(name)) for name in LIST_VALUE_FIELDS
        }
        return nested_to_json(table.withColumns(array_cols), keep=array_cols)

    return with_timestamps(union_all(map(flatten, tables)), *TIMESTAMP_FIELDS)


def nested_to_json(table: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Serialize arrays, structs and maps to compact JSON strings, preserving nulls."""
    nested_types = (ArrayType, MapType, StructType)
    types = {field.name: field.dataType for field in table.schema}
    nested_cols = {
        name for name, data_type in types.items() if isinstance(data_type, nested_types)
    }

    def serialize_column(name: str) -> Column:
        if isinstance(types[name], ArrayType):
            return F.when(F.array_size(name) == 0, "[]").otherwise(F.to_json(name))
        return F.to_json(name)

    return table.withColumns(
        {name: serialize_column(name) for name in nested_cols.difference(keep)}
    )


def with_timestamps(table: DataFrame, *string_cols: str) -> DataFrame:
    """Add ``<name>_ts`` for each string column, parsing only where the timestamp is missing."""
    columns = table.columns

    def resolve_timestamp(name: str) -> Column:
        existing = [F.col(f"{name}_ts")] if f"{name}_ts" in columns else []
        parsed = (
            [parse_timestamp(F.col(name))] if name in columns or not existing else []
        )
        return F.coalesce(*existing, *parsed)

    return table.withColumns(
        {f"{name}_ts": resolve_timestamp(name) for name in string_cols}
    )


def _list_values(name: str, data_type: DataType | None) -> Column:
    field = LIST_VALUE_FIELDS[name]
    if data_type is None:
        return F.lit(None).cast("array<string>")
    if isinstance(data_type, ArrayType):
        return (
            F.col(name)[field]
            if isinstance(data_type.elementType, StructType)
            else F.col(name)
        )

    def extract_value(element: Column) -> Column:
        is_object = element.startswith("{") & F.json_object_keys(element).isNotNull()
        return F.when(is_object, F.get_json_object(element, f"$.{field}")).otherwise(
            element
        )

    return F.transform(F.from_json(name, "array<string>"), extract_value)
