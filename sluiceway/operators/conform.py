"""Coercion of loosely typed JSON to a Spark schema, using native column expressions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial, reduce
from operator import getitem
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, expr, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from sluiceway.functions.json import Json, parse
from sluiceway.functions.sql import alias_exprs, sql_lambda, let, literal, quote, struct
from sluiceway.operators.reshape import evaluate_once

BAD_FIELDS = "_bad_fields"

Converter = Callable[[Json], str]
FieldReader = Callable[[Json, Converter], str]
"""Computes a field from its enclosing object; its second argument converts a value to the field's type."""

_SCALAR_CONVERTERS: dict[type, Converter] = {
    StringType: Json.text,
    LongType: Json.integer,
    DoubleType: Json.double,
    BooleanType: Json.boolean,
    DateType: Json.date,
    TimestampType: Json.timestamp,
    BinaryType: Json.binary,
    VariantType: Json.free_form,
}
_NARROWING_CONVERTERS: dict[type, Converter] = {
    IntegerType: Json.integer,
    ShortType: Json.integer,
    ByteType: Json.integer,
    FloatType: Json.double,
}


@dataclass(frozen=True)
class MappingRules:
    """Rules for mapping a service's JSON to a schema.

    :param sources: source overrides for fields that are not read from the key of the same name. Each entry
        maps a field name (matched at any depth) or a full dotted path with a leading dot to a dotted JSON path
        or a :data:`FieldReader`.
    :param naming: maps a field name to its JSON key when there is no override.
    :param empty_text_is_null: treat ``""`` as null for every type.
    :param empty_object_is_null: treat ``{}`` as null for every type.
    :param missing_list_is_empty: treat a missing or null array as ``[]``.
    """

    sources: Mapping[str, str | FieldReader] = field(default_factory=dict)
    naming: Callable[[str], str] = str
    empty_text_is_null: bool = False
    empty_object_is_null: bool = False
    missing_list_is_empty: bool = False

    def with_sources(self, sources: Mapping[str, str | FieldReader]) -> MappingRules:
        """Return a copy of these rules with the given field sources added or overridden."""
        return replace(self, sources={**self.sources, **sources})

    def apply(
        self, df: DataFrame, record: Json, schema: StructType, keep: Sequence[str]
    ) -> DataFrame:
        """Select the ``keep`` expressions and one column per field. Values that cannot be converted become null."""
        members_df = evaluate_once(df, {"_members": self._members(record, schema, "")})
        return evaluate_once(
            members_df, self._fields(record, "_members", schema, ""), keep
        )

    def convert(self, value: Json, data_type: DataType, trail: str = "") -> str:
        """Build an expression that converts a JSON value to ``data_type``."""
        converted = self._convert(value, data_type, trail)
        is_blank = self._blanks(value)
        if is_blank and not isinstance(data_type, StructType):
            converted = f"IF({is_blank}, NULL, {converted})"
        if self.missing_list_is_empty and isinstance(data_type, ArrayType):
            converted = f"coalesce({converted}, array())"
        return converted

    def failures(
        self, record: Json, schema: StructType, column_prefix: str = "", trail: str = ""
    ) -> dict[str, str]:
        """Build a predicate per field that detects a missing required value or a failed conversion at any depth.

        The predicates compare the JSON with the converted columns, so nothing is converted twice.
        """
        failures = {}
        for struct_field in schema:
            path = f"{trail}.{struct_field.name}"
            column = column_prefix + quote(struct_field.name)
            source = self._route(struct_field.name, path)
            checks = [] if struct_field.nullable else [f"{column} IS NULL"]
            if isinstance(source, list) and not isinstance(
                struct_field.dataType, StringType
            ):
                checks.append(
                    self._lost(
                        reduce(getitem, source, record),
                        column,
                        struct_field.dataType,
                        path,
                    )
                )
            failures[struct_field.name] = f"({' OR '.join(checks) or 'false'})"
        return failures

    def _route(self, name: str, path: str) -> list[str] | FieldReader:
        """Resolve a field to its JSON key path or its custom reader."""
        source = self.sources.get(path, self.sources.get(name))
        if source is None:
            return [self.naming(name)]
        return source.split(".") if isinstance(source, str) else source

    def _is_plain_text(self, data_type: DataType) -> bool:
        return isinstance(data_type, StringType) and not (
            self.empty_text_is_null or self.empty_object_is_null
        )

    def _member_types(self, schema: StructType, trail: str) -> dict[str, str]:
        """Map each top-level JSON key used by the schema to the type it is read as: string or variant."""
        types: dict[str, str] = {}
        for struct_field in schema:
            source = self._route(struct_field.name, f"{trail}.{struct_field.name}")
            if isinstance(source, list):
                is_string = (
                    len(source) == 1
                    and self._is_plain_text(struct_field.dataType)
                    and source[0] not in types
                )
                types[source[0]] = "string" if is_string else "variant"
        # Keys that Spark cannot address as struct fields are looked up individually.
        key_counts = Counter(key.lower() for key in types)
        return {
            key: type_name
            for key, type_name in types.items()
            if key_counts[key.lower()] == 1 and "`" not in key
        }

    def _members(self, value: Json, schema: StructType, trail: str) -> str:
        """Cast a JSON object to a struct of the keys used by the schema.

        The cast takes a single pass over the keys that are present. Looking up a missing key is slow in Spark,
        and most keys of a wide schema are missing.
        """
        ddl = ", ".join(
            f"{quote(key)} {type_name}"
            for key, type_name in self._member_types(schema, trail).items()
        )
        return value.cast(f"struct<{ddl}>")

    def _fields(
        self, record: Json, members: str, schema: StructType, trail: str
    ) -> dict[str, str]:
        types = self._member_types(schema, trail)
        field_exprs = {}
        for struct_field in schema:
            path = f"{trail}.{struct_field.name}"
            source = self._route(struct_field.name, path)
            convert = partial(self.convert, data_type=struct_field.dataType, trail=path)
            if not isinstance(source, list):
                field_exprs[struct_field.name] = source(record, convert)
            elif types.get(source[0]) == "string":
                field_exprs[struct_field.name] = f"{members}.{quote(source[0])}"
            else:
                root = (
                    Json(f"{members}.{quote(source[0])}")
                    if source[0] in types
                    else record[source[0]]
                )
                field_exprs[struct_field.name] = convert(
                    reduce(getitem, source[1:], root)
                )
        return field_exprs

    def _blanks(self, value: Json) -> str:
        checks = [f"{value.string()} <=> ''"] if self.empty_text_is_null else []
        checks += [f"{value.key_count()} <=> 0"] if self.empty_object_is_null else []
        return " OR ".join(checks)

    def _convert(self, value: Json, data_type: DataType, trail: str) -> str:
        type_class = type(data_type)
        if type_class in _SCALAR_CONVERTERS:
            return _SCALAR_CONVERTERS[type_class](value)
        if type_class in _NARROWING_CONVERTERS:
            return f"try_cast({_NARROWING_CONVERTERS[type_class](value)} AS {data_type.simpleString()})"
        if isinstance(data_type, DecimalType):
            return value.decimal(data_type.precision, data_type.scale)
        if isinstance(data_type, StructType):
            return f"CASE WHEN {value.key_count()} > 0 THEN {self._convert_object(value, data_type, trail)} END"
        if isinstance(data_type, ArrayType) and self._is_plain_text(
            data_type.elementType
        ):
            return value.texts()
        if isinstance(data_type, ArrayType):
            return value.each(
                lambda element: self.convert(element, data_type.elementType, trail)
            )
        if isinstance(data_type, MapType):
            return self._convert_map(value, data_type, trail)
        raise TypeError(
            f"no conversion from JSON to {data_type.simpleString()}; supply a converter"
        )

    def _convert_object(self, value: Json, schema: StructType, trail: str) -> str:
        members = self._members(value, schema, trail)
        if list(self._member_types(schema, trail).items()) == [
            (name, "string") for name in schema.names
        ]:
            return members
        return let(
            members,
            lambda members_ref: struct(self._fields(value, members_ref, schema, trail)),
        )

    def _convert_map(self, value: Json, data_type: MapType, trail: str) -> str:
        if isinstance(data_type.keyType, StringType) and self._is_plain_text(
            data_type.valueType
        ):
            return value.cast("map<string, string>")
        convert_value = sql_lambda(
            lambda _, entry: self.convert(Json(entry), data_type.valueType, trail), 2
        )
        converted = f"transform_values({value.entries()}, {convert_value})"
        if isinstance(data_type.keyType, StringType):
            return converted

        def convert_key(key: str, _entry: str = "") -> str:
            return self._convert(
                Json(f"CAST({key} AS variant)"), data_type.keyType, trail
            )

        is_valid_key = sql_lambda(lambda key: f"{convert_key(key)} IS NOT NULL")
        return (
            f"CASE WHEN forall(map_keys({value.entries()}), {is_valid_key})"
            f" THEN transform_keys({converted}, {sql_lambda(convert_key, 2)}) END"
        )

    def _lost(self, value: Json, column: str, data_type: DataType, trail: str) -> str:
        def any_element_failed(
            raw_values: str, converted_values: str, element_type: DataType
        ) -> str:
            has_failed = sql_lambda(
                lambda raw, result: self._lost(Json(raw), result, element_type, trail),
                2,
            )
            return f"array_contains(zip_with({raw_values}, {converted_values}, {has_failed}), true) <=> true"

        child_failed = "false"
        if isinstance(data_type, StructType):
            child_failed = (
                " OR ".join(
                    self.failures(value, data_type, f"{column}.", trail).values()
                )
                or "false"
            )
        elif isinstance(data_type, ArrayType):
            child_failed = any_element_failed(
                value.as_list(), column, data_type.elementType
            )
            if not data_type.containsNull:
                child_failed += f" OR ({value.is_set()} AND {value.elements()} IS NULL)"
        elif isinstance(data_type, MapType):
            child_failed = any_element_failed(
                f"map_values({value.entries()})",
                f"map_values({column})",
                data_type.valueType,
            )
        has_value = f"{value.is_set()} AND NOT ({self._blanks(value) or 'false'})"
        return f"IF({column} IS NULL, {has_value}, {child_failed})"


def as_schema(schema: str | StructType) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else _parse_ddl(f"struct<{schema}>")


def as_data_type(data_type: str | DataType) -> DataType:
    """Return ``data_type`` as a ``DataType``, parsing it if it is a DDL string."""
    return _parse_ddl(data_type) if isinstance(data_type, str) else data_type


def bad_fields(record: Json, schema: StructType, rules: MappingRules) -> str:
    """Build an array expression listing the columns that failed conversion, in alphabetical order."""
    failures = sorted(rules.failures(record, schema).items())
    failed_names = ", ".join(
        f"CASE WHEN {has_failed} THEN {literal(name)} END"
        for name, has_failed in failures
    )
    return f"array_compact(CAST(array({failed_names}) AS array<string>))"


def conform(
    df: DataFrame,
    payload_col: str,
    schema: str | StructType,
    *,
    keep: Sequence[str] = (),
    on_error: Literal["list", "fail"] = "list",
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
    rules: MappingRules = MappingRules(),
) -> DataFrame:
    """Convert the JSON objects in the string or variant column ``payload_col`` to ``schema``.

    Undeclared keys are dropped and missing fields become null. A field fails if it is required and has no
    value, or if any value within it cannot be converted.

    :param keep: input columns to pass through.
    :param on_error: ``"list"`` sets each failed field to null, lists it in ``_bad_fields`` and drops
        payloads that are not JSON objects. ``"fail"`` fails the job in either case.
    :param converters: custom conversions for top-level fields, from a variant column to the
        field's type. A null result for a non-null input counts as a failure.
    """
    if on_error not in ("list", "fail"):
        raise ValueError(f"on_error must be 'list' or 'fail', not {on_error!r}")
    schema = as_schema(schema)
    converters = converters or {}
    unknown_fields = sorted(set(converters) - set(schema.names))
    if unknown_fields:
        raise ValueError(
            f"converters name fields that the schema lacks: {unknown_fields}"
        )

    keep_cols = [quote(name) for name in keep]
    record = Json("_record")
    is_string = isinstance(df.schema[payload_col].dataType, StringType)
    parsed_df = evaluate_once(
        df,
        {"_record": parse(quote(payload_col)) if is_string else quote(payload_col)},
        keep=keep_cols,
    )
    reject_expr = (
        "raise_error('a payload is no JSON object')" if on_error == "fail" else "false"
    )
    objects_df = parsed_df.filter(f"IF({record.is_object()}, true, {reject_expr})")

    builtin_schema = StructType(
        [struct_field for struct_field in schema if struct_field.name not in converters]
    )
    typed_df = rules.apply(objects_df, record, builtin_schema, [*keep_cols, "_record"])
    for name, convert in converters.items():
        raw_value = record[rules.naming(name)]
        converted = convert(expr(raw_value.variant())).cast(schema[name].dataType)
        typed_df = typed_df.withColumn(name, when(expr(raw_value.is_set()), converted))

    # Validate a custom converter's result as a whole, without inspecting nested values.
    custom_fields = [
        StructField(name, VariantType(), schema[name].nullable) for name in converters
    ]
    checked_df = evaluate_once(
        typed_df,
        {
            BAD_FIELDS: bad_fields(
                record, StructType([*builtin_schema, *custom_fields]), rules
            )
        },
    )
    if on_error == "fail":
        error_message = f"concat('cannot convert ', array_join({BAD_FIELDS}, ', '))"
        valid_df = checked_df.filter(
            f"IF(size({BAD_FIELDS}) = 0, true, raise_error({error_message}))"
        )
        return valid_df.selectExpr(*keep_cols, *map(quote, schema.names))
    values = {
        name: f"IF(array_contains({BAD_FIELDS}, {literal(name)}), NULL, {quote(name)})"
        for name in schema.names
    }
    return checked_df.selectExpr(*keep_cols, *alias_exprs(values), BAD_FIELDS)


def cast_variant(value: Column, data_type: str | DataType) -> Column:
    """Convert a variant column to ``data_type`` using the default mapping rules, returning null on failure."""
    convert = sql_lambda(
        lambda element: MappingRules().convert(Json(element), as_data_type(data_type))
    )
    return call_function("transform", array(value), expr(convert))[0]


@lru_cache(maxsize=1024)
def _parse_ddl(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)
