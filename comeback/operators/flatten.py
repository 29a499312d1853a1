"""Flatten nested JSON records, stored as Spark variants, into dotted fields. Arrays are not traversed."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from comeback.functions.columns import (
    with_non_inlined_column,
    array_literal,
    parse_expressions,
    quoted,
)
from comeback.limits import MAX_COLUMNS
from comeback.workspace import checkpoint

_LEVELS_PER_PLAN = 8
_JSON_TYPE = """decode(
    _type, 'VOID', NULL, 'OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string', 'BOOLEAN', 'boolean', 'number'
)"""


class RecordSchema(NamedTuple):
    """An inferred schema, and whether it covers every key in the records."""

    struct: StructType
    is_complete: bool


def infer_union_schema(
    records_df: DataFrame, required_paths: Collection[str] = ()
) -> RecordSchema:
    """Infer a merged schema for the `record` column. Arrays, all-null keys and mixed-type keys become strings.

    At most `MAX_COLUMNS` keys are collected: the dotted `required_paths` first, then the most frequent.
    """
    max_columns = MAX_COLUMNS.of(records_df.sparkSession)
    # Records with the same variant schema have the same keys, so one sample per schema is enough.
    schema_groups = records_df.groupBy(F.expr("xxhash64(schema_of_variant(record))"))
    schema_groups = checkpoint(
        schema_groups.agg(
            *parse_expressions("first(record) AS record", "count(*) AS n")
        ).select("record", "n")
    )
    type_sql = """CASE WHEN min(json_type) != max(json_type) OR max(json_type) = 'array' THEN 'STRING'
        WHEN max(json_type) = 'object' THEN 'OBJECT'
        ELSE schema_of_variant_agg(if(json_type = 'array', NULL, value)) END AS kind"""
    keys_df = (
        _traverse_records(schema_groups)
        .filter("size(keys) > 0")
        .groupBy("keys")
        .agg(*parse_expressions("sum(n) AS n", type_sql))
    )
    keys_df = keys_df.withColumn(
        "_required",
        array_literal(
            (path.split(".") for path in required_paths), "array<array<string>>"
        ),
    )
    # An object occurs at least as often as its fields, so parents sort before their children.
    sort_keys = parse_expressions(
        "NOT exists(_required, path -> slice(path, 1, size(keys)) = keys)",
        "-n",
        "size(keys)",
        "keys",
    )
    key_rows = keys_df.orderBy(*sort_keys).select("keys", "kind").take(max_columns + 1)
    return RecordSchema(
        _build_struct_type(
            {tuple(path): type_name for path, type_name in key_rows[:max_columns]}
        ),
        len(key_rows) <= max_columns,
    )


def extract_overflow_fields(records_df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Return the `path` and string `value` of each field that has no column in `schema`."""
    if schema.is_complete:
        return records_df.limit(0).selectExpr(
            "* EXCEPT (record)", "string(NULL) AS path", "string(NULL) AS value"
        )
    schema_paths = F.lit([".".join(path) for path in _leaves(schema.struct)]).cast(
        "array<string>"
    )
    path_prefixes = F.expr(
        "transform(keys, (key, level) -> array_join(slice(keys, 1, level + 1), '.'))"
    )
    overflow_df = (
        _traverse_records(records_df)
        .filter("json_type != 'object'")
        .filter(~F.arrays_overlap(path_prefixes, schema_paths))
    )
    return overflow_df.selectExpr(
        "* EXCEPT (keys, value, json_type)", "string(value) AS value"
    )


def flatten(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the variant column `record` with one dotted column per leaf field of `schema`.

    A missing key, a JSON null and a null parent all produce null. Other columns are passed through, and a
    key whose name collides with one of them is prefixed with `record.`.
    """
    passthrough_columns = [name for name in records_df.columns if name != "record"]
    nested_df = with_non_inlined_column(
        records_df, "_nested", F.col("record").try_cast(schema)
    )

    def build_leaf_sql(path: tuple[str, ...]) -> str:
        name = ".".join(path)
        return f"_nested.{'.'.join(map(quoted, path))} AS {quoted(f'record.{name}' if name in passthrough_columns else name)}"

    return nested_df.selectExpr(
        *map(quoted, passthrough_columns), *map(build_leaf_sql, _leaves(schema))
    )


def extract_record_fields(records_df: DataFrame) -> DataFrame:
    """Return one row per record and key that holds a string, number, boolean or array, at any depth.

    No schema is needed, so the number of distinct keys is unlimited. Exactly one value column is set per row.
    """
    return (
        _traverse_records(records_df)
        .filter("json_type != 'object'")
        .selectExpr(
            "* EXCEPT (keys, value, json_type)",
            "if(json_type = 'string', string(value), NULL) AS text_value",
            "if(json_type = 'number', double(value), NULL) AS number_value",
            "if(json_type = 'boolean', boolean(value), NULL) AS bool_value",
            "if(json_type = 'array', size(CAST(value AS array<variant>)), NULL) AS list_length",
        )
    )


def profile_key_paths(records_df: DataFrame) -> DataFrame:
    """Return each key path with its JSON type and the number of records where it is present, null or absent."""
    path_stats_df = checkpoint(
        _traverse_records(records_df.select("record"))
        .groupBy("path", "json_type")
        .count()
        .groupBy("path")
        .agg(
            *parse_expressions(
                "max(json_type) AS json_type",
                "sum(count) AS n_present",
                "sum(if(json_type IS NULL, count, 0)) AS n_null",
            )
        )
    )
    n_records = path_stats_df.filter("path IS NULL").select("n_present").scalar()
    return path_stats_df.filter("path IS NOT NULL").withColumn(
        "n_absent", n_records - F.col("n_present")
    )


def _build_struct_type(types_by_path: Mapping[tuple[str, ...], str]) -> StructType:
    """Build a nested schema from key paths and their variant type names. Objects with no fields become strings."""
    scalar_types = {
        type_name: DataType.fromDDL(type_name)
        for type_name in set(types_by_path.values()) - {"OBJECT"}
    }
    structs = {path[:-1]: StructType() for path in (*types_by_path, ("",))}
    for path, type_name in sorted(types_by_path.items()):
        data_type = (
            structs.get(path) if type_name == "OBJECT" else scalar_types[type_name]
        )
        is_supported = isinstance(data_type, (StructType, NumericType, BooleanType))
        structs[path[:-1]].add(path[-1], data_type if is_supported else StringType())
    return structs[()]


def _leaves(
    struct: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def _traverse_records(records_df: DataFrame) -> DataFrame:
    """Explode each record into one row per key, with `keys`, dotted `path`, `value` and `json_type`.

    Each record also gets a root row with a null `path`.
    """
    fields_df = records_df.selectExpr(
        "* EXCEPT (record)",
        "CAST(array() AS array<string>) AS keys",
        "record AS value",
        "false AS is_object",
    )
    for level in range(1, _get_max_nesting_depth(records_df) + 1):
        fields_df = _explode_objects(fields_df)
        if level % _LEVELS_PER_PLAN == 0:
            fields_df = checkpoint(fields_df)
    outer_type = F.expr(
        "if(is_object, 'OBJECT', substring_index(schema_of_variant(value), '<', 1))"
    )
    typed_df = with_non_inlined_column(fields_df, "_type", outer_type)
    path_sql = "if(size(keys) = 0, NULL, array_join(keys, '.')) AS path"
    return typed_df.selectExpr(
        "* EXCEPT (_type, is_object)", path_sql, f"{_JSON_TYPE} AS json_type"
    )


def _get_max_nesting_depth(records_df: DataFrame) -> int:
    """Return the maximum bracket depth of any record's variant schema, such as `OBJECT<a: OBJECT<b: STRING>>`."""
    brackets_sql = (
        "regexp_replace(schema_of_variant(record), '`[^`]*`|[^<>`]+', '') AS brackets"
    )
    brackets_df = records_df.selectExpr(brackets_sql).distinct()
    max_depth_sql = """aggregate(
        split(brackets, ''),
        struct(0 AS now, 0 AS most),
        (depth, mark) -> struct(depth.now + if(mark = '<', 1, -1), greatest(depth.now, depth.most))
    ).most"""
    return brackets_df.selectExpr(f"max({max_depth_sql})").first()[0] or 0


def _explode_objects(fields_df: DataFrame) -> DataFrame:
    """Explode each row that holds an object into a row flagged `is_object` and one row per field."""
    return (
        fields_df.selectExpr("*", "try_cast(value AS map<string, variant>) AS _members")
        .selectExpr(
            "*",
            "explode(if(_members IS NULL, array(false), array(false, true))) AS _inside",
        )
        .selectExpr(
            "*", "explode_outer(if(_inside, _members, NULL)) AS (_key, _member)"
        )
        .filter("_key IS NOT NULL OR NOT _inside")
        .selectExpr(
            "* EXCEPT (keys, value, is_object, _members, _inside, _key, _member)",
            "if(_inside, array_append(keys, _key), keys) AS keys",
            "if(_members IS NULL, value, _member) AS value",
            "is_object OR (_members IS NOT NULL AND NOT _inside) AS is_object",
        )
    )
