"""Source table definitions and the conversion of landed records into typed changes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from sluiceway.functions.sql import literal, quote
from sluiceway.operators.audit import invalid_values_reason, missing_field_reason
from sluiceway.operators.changes import apply_changes, keep_first, keep_last
from sluiceway.operators.conform import FieldReader, MappingRules, as_schema, bad_fields
from sluiceway.operators.reshape import union_all, with_columns
from sluiceway.sources.records import (
    LANDING_ORDER,
    ORIGIN_COLUMNS,
    RECORD,
    to_quarantine_rows,
)


class Mode(StrEnum):
    """The ingestion mode of a source table."""

    SNAPSHOT = "snapshot"
    APPEND = "append"
    CDC = "cdc"
    CDC_WITH_DELETES = "cdc_with_deletes"


Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SourceTable:
    """The definition of a table ingested from a source service.

    :param columns: the table schema, as DDL or a ``StructType``.
    :param keys: primary key fields; use dotted paths for nested fields. An append table with keys is
        deduplicated by key, keeping the first landed record.
    :param cursor: the column that orders changes per key. Landing order breaks ties, and is used if there is no cursor.
    :param mode: defaults to ``cdc`` if a cursor is set, otherwise ``snapshot``.
    :param history: keep every version (SCD type 2) instead of current rows.
    :param endpoint: the endpoint to read records from; defaults to the table name. Use ``"*"`` for all endpoints.
    :param required: fields that every record must have; defaults to the keys and the cursor.
    :param strict: reject a record if any value cannot be cast, instead of setting that value to null.
    :param prepare: a transform applied to landed records before casting, e.g. to extract nested records.
    :param delete_when: a predicate on the landed record that marks it as a tombstone.
    :param deletes: a tombstone feed, defined as a table with the same keys and cursor as this one.
    :param parents: maps the name of each parent table to a function that joins in its rows.
    :param derive: a transform applied to a snapshot after it has been deduplicated by key.
    :param split_by: a column used to split the output into one table per value.
    """

    name: str
    columns: str | StructType
    keys: tuple[str, ...] = ()
    cursor: str | None = None
    mode: Mode | None = None
    history: bool = False
    endpoint: str | None = None
    rules: MappingRules = MappingRules()
    required: tuple[str, ...] | None = None
    strict: bool = False
    prepare: Step | None = None
    delete_when: str = "_is_delete"
    deletes: SourceTable | None = None
    parents: Mapping[str, Callable[[DataFrame, DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    derive: Step | None = None
    split_by: str | None = None

    def __post_init__(self) -> None:
        default_mode = (
            Mode.CDC_WITH_DELETES
            if self.deletes
            else Mode.CDC if self.cursor else Mode.SNAPSHOT
        )
        object.__setattr__(self, "mode", Mode(self.mode or default_mode))
        object.__setattr__(self, "endpoint", self.endpoint or self.name)
        if not self.keys and (
            self.history or self.mode in (Mode.CDC, Mode.CDC_WITH_DELETES)
        ):
            raise ValueError(f"table {self.name} needs keys")

    @property
    def schema(self) -> StructType:
        return as_schema(self.columns)

    @property
    def sequence(self) -> str:
        """The column that orders changes per key."""
        return self.cursor or "_landing_id"

    @property
    def endpoints(self) -> tuple[str, ...]:
        """All endpoints that the table reads from, including its delete feed."""
        return (self.endpoint, *(self.deletes.endpoints if self.deletes else ()))

    def narrowed(self, *paths: str) -> SourceTable:
        """Return a copy pruned to the dotted ``paths`` plus the key, cursor and required fields, for cheaper reads."""
        return replace(
            self,
            columns=_prune_schema(
                self.schema, {*paths, *self.keys, self.sequence, *self._required()}
            ),
        )

    def as_log(self) -> SourceTable:
        """Return a copy of this table configured as an append-only log of all its upserts."""
        overrides = {
            "keys": (),
            "cursor": None,
            "history": False,
            "deletes": None,
            "split_by": None,
        }
        return replace(self, mode=Mode.APPEND, required=self._required(), **overrides)

    def checked(
        self, records: DataFrame, parents: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Cast this table's records to its schema and validate them, setting ``_problem`` on invalid rows."""
        source_df = (
            records
            if self.endpoint == "*"
            else records.filter(f"_endpoint = {literal(self.endpoint)}")
        )
        source_df = self.prepare(source_df) if self.prepare else source_df
        passthrough = [
            *(name for name in ORIGIN_COLUMNS if name != "_is_delete"),
            "_position",
            "_record",
            "_raw",
            "_problem",
        ]
        passthrough.append(f"{self.delete_when} AS _is_delete")
        typed_df = self.rules.apply(source_df, RECORD, self.schema, passthrough)
        for name, join in self.parents.items():
            typed_df = join(typed_df, (parents or {})[name])
        validated_df = with_columns(typed_df, {"_problem": self._problem()})
        return (
            union_all([validated_df, self.deletes.checked(records)])
            if self.deletes
            else validated_df
        )

    def changes(
        self, records: DataFrame, parents: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Convert records to typed changes, dropping invalid rows."""
        return self.accepted(self.checked(records, parents))

    def accepted(self, validated_df: DataFrame) -> DataFrame:
        """Return the valid rows from :meth:`checked`, with their landing order columns and delete flag."""
        accepted_df = validated_df.filter("_problem IS NULL")
        return accepted_df.selectExpr(
            *map(quote, self.schema.names), *LANDING_ORDER, "_is_delete"
        )

    def rejected(self, validated_df: DataFrame) -> DataFrame:
        """Return the invalid rows from :meth:`checked` in the quarantine schema."""
        return to_quarantine_rows(
            validated_df.filter("_problem IS NOT NULL"), self.name
        )

    def reduce(self, changes: DataFrame) -> DataFrame:
        """Compute the table contents from :meth:`changes` in a single batch, without writing them."""
        if self.mode in (Mode.CDC, Mode.CDC_WITH_DELETES):
            scd = 2 if self.history else 1
            return apply_changes(
                changes, self.keys, self.sequence, scd=scd, tie_break=LANDING_ORDER
            )
        df = changes.filter("NOT _is_delete").drop("_is_delete")
        if self.keys:
            df = (keep_first if self.mode is Mode.APPEND else keep_last)(
                df, self.keys, LANDING_ORDER
            )
        if self.mode is Mode.APPEND:
            return df
        snapshot_df = df.drop(*LANDING_ORDER)
        return self.derive(snapshot_df) if self.derive else snapshot_df

    def evaluate(
        self, records: DataFrame, parents: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Compute the table contents from landed records. For a snapshot, they must come from one full extract."""
        return self.reduce(self.changes(records, parents))

    def _required(self) -> tuple[str, ...]:
        return (
            (*self.keys, *filter(None, [self.cursor]))
            if self.required is None
            else self.required
        )

    def _problem(self) -> str:
        cast_error = (
            invalid_values_reason(bad_fields(RECORD, self.schema, self.rules))
            if self.strict
            else "NULL"
        )
        return f"coalesce(_problem, {cast_error}, {missing_field_reason(self._required())})"


def delete_feed(
    endpoint: str, columns: str, sources: Mapping[str, str | FieldReader], **options
) -> SourceTable:
    """Define an endpoint whose records are tombstones; ``columns`` are the target table's key and cursor."""
    key, cursor = (column.split()[0] for column in columns.split(","))
    return SourceTable(
        endpoint,
        columns,
        (key,),
        cursor,
        rules=MappingRules(sources),
        delete_when="true",
        **options,
    )


def _prune_schema(data_type: DataType, paths: set[str]) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_schema(data_type.elementType, paths))
    fields = []
    for child in data_type:
        nested_paths = {
            path.removeprefix(f"{child.name}.")
            for path in paths
            if path.startswith(f"{child.name}.")
        }
        if child.name in paths:
            fields.append(child)
        elif nested_paths:
            fields.append(
                StructField(
                    child.name,
                    _prune_schema(child.dataType, nested_paths),
                    child.nullable,
                )
            )
    return StructType(fields)
