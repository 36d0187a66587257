from collections import Counter

from tests.models.landed import history, latest, only
from tests.models.values import (
    INVALID,
    at,
    binary,
    boolean,
    day,
    double,
    integer,
    listed,
    loads,
    money,
    text,
    timestamp,
)

_ORDER = {
    "order_id": text,
    "user_id": text,
    "amount": double,
    "status": text,
    "updated_at": timestamp,
}


def _to_struct(value):
    return value if isinstance(value, dict) and value else None


_CONVERTERS = {
    "integer": integer,
    "double": double,
    "timestamp": timestamp,
    "struct": _to_struct,
}


def _convert_fields(record, fields):
    """Return the converted row and the sorted names of the fields that failed conversion."""
    row = {
        name: None if at(record, name) is None else convert(at(record, name))
        for name, convert in fields.items()
    }
    return row, sorted(
        name for name in fields if row[name] is None and at(record, name) is not None
    )


def _valid_rows(landed, table, fields, deletes=False):
    for feed_row, record in landed.feed(table):
        row, invalid_fields = _convert_fields(record, fields)
        if (
            isinstance(record, dict)
            and not invalid_fields
            and (deletes or not feed_row["is_delete"])
        ):
            yield row | {"record_id": feed_row["record_id"]} | (
                {"gone": True} if feed_row["is_delete"] else {}
            )


def ingest_users_latest(landed):
    fields = {
        "user_id": text,
        "email": text,
        "display_name": text,
        "status": text,
        "updated_at": timestamp,
    }
    return latest(_valid_rows(landed, "users", fields), "user_id", "updated_at")


def ingest_orders_with_deletes(landed):
    return latest(
        _valid_rows(landed, "orders", _ORDER, deletes=True), "order_id", "updated_at"
    )


def ingest_metrics_history(landed):
    fields = {
        "metric_id": text,
        "name": text,
        "host": text,
        "updated_at": timestamp,
        "value": _to_struct,
    }
    fields |= {"value.count": integer, "value.label": text, "value.measure": double}
    rows = [
        {name.replace(".", "_"): value for name, value in row.items()}
        | {"valid_from": row["updated_at"]}
        for row in _valid_rows(landed, "metrics", fields)
    ]
    return only(
        history(rows, "metric_id"),
        "metric_id valid_from valid_to name host value_count value_label value_measure",
    )


def ingest_events_append(landed):
    fields = {
        "event_id": text,
        "event_type": text,
        "user_id": text,
        "payload": text,
        "created_at": timestamp,
    }
    rows = [
        row | {"event_payload": row["payload"]}
        for row in _valid_rows(landed, "events", fields)
        if row["event_id"] is not None
    ]
    return only(rows, "record_id event_id event_type user_id event_payload created_at")


def custom_source_batch_read(landed):
    rows = [
        row
        for row in _valid_rows(landed, "orders", _ORDER)
        if row["status"] == "dispatched" and row["order_id"] is not None
    ]
    return only(rows, "record_id order_id user_id amount updated_at")


def ingest_configured_tables(landed):
    for spec in (
        spec for spec in landed.table("sync_tables") if spec["source_name"] == "shop"
    ):
        scd_type = (spec["scd_type"] or "SCD_TYPE_1").upper()
        mode = (
            "append"
            if scd_type == "APPEND_ONLY"
            else spec["ingestion_type"]
            or ("cdc" if spec["cursor_field"] else "snapshot")
        )
        keys, sequence_by = (
            spec["key_override"] or spec["primary_keys"] or [None],
            spec["sequence_by"] or spec["cursor_field"],
        )
        fields = {
            field["name"]: _CONVERTERS.get(field["type"], text)
            for field in spec["field_list"] or []
        }
        merge_fields = {
            "append": [],
            "snapshot": keys,
            "cdc": [*keys, sequence_by],
            "cdc_with_deletes": [*keys, sequence_by],
        }.get(mode)
        summary = {
            "spec_id": spec["spec_id"],
            "mode": mode,
            "current_rows": None,
            "rejected_rows": None,
        }
        if (
            merge_fields is None
            or set(merge_fields) - set(fields)
            or scd_type not in ("SCD_TYPE_1", "SCD_TYPE_2", "APPEND_ONLY")
        ):
            yield summary
            continue
        feed = landed.feed(spec["table_name"])
        if mode == "snapshot":
            feed = [
                pair
                for pair in feed
                if pair[0]["sync_run"]
                == max(feed_row["sync_run"] for feed_row, _ in feed)
            ]
        feed = [
            pair
            for pair in feed
            if mode == "cdc_with_deletes" or not pair[0]["is_delete"]
        ]
        required = [
            field["name"] for field in spec["field_list"] or [] if field["required"]
        ] + [sequence_by] * mode.startswith("cdc")
        valid_rows = []
        for feed_row, record in feed:
            row, invalid_fields = _convert_fields(record, fields)
            if (
                isinstance(record, dict)
                and not invalid_fields
                and all(row[name] is not None for name in required)
            ):
                key = (
                    feed_row["record_id"]
                    if mode == "append"
                    else repr([row[name] for name in keys])
                )
                sequence = row[sequence_by] if mode.startswith("cdc") else 0
                valid_rows.append(
                    {"key": key, "order": sequence}
                    | ({"gone": True} if feed_row["is_delete"] else {})
                )
        yield (
            summary
            | {
                "current_rows": len(latest(valid_rows, "key", "order")),
                "rejected_rows": len(feed) - len(valid_rows),
            }
        )


def _invoices(landed, fields):
    for feed_row, record in landed.feed("invoices"):
        if isinstance(record, dict):
            row, invalid_fields = _convert_fields(record, fields)
            yield row | {
                "record_id": feed_row["record_id"],
                "bad_fields": invalid_fields,
            }


def conform_scalar_types(landed):
    fields = {
        "invoice_id": text,
        "quantity": integer,
        "total": money,
        "rate": double,
        "paid": boolean,
    }
    return _invoices(landed, fields | {"due_date": day, "issued_at": timestamp})


def conform_nested_types(landed):
    def all_convertible(values, convert):
        return all(value is None or convert(value) is not None for value in values)

    def parse_counts(value):
        return (
            [integer(element) for element in listed(value)]
            if all_convertible(listed(value), integer)
            else None
        )

    def parse_fees(value):
        is_valid_map = isinstance(value, dict) and all_convertible(
            value.values(), double
        )
        return (
            {key: double(fee) for key, fee in value.items()} if is_valid_map else None
        )

    def parse_variant(value):
        parsed = loads(value) if isinstance(value, str) else value
        return None if parsed is INVALID else [parsed]

    def parse_point(value):
        coordinates = (
            [double(part) for part in value.split(",")]
            if isinstance(value, str)
            else []
        )
        return (
            coordinates if len(coordinates) == 2 and None not in coordinates else None
        )

    for row in _invoices(
        landed,
        {
            "signature": binary,
            "line_counts": parse_counts,
            "fees": parse_fees,
            "extra": parse_variant,
            "location": parse_point,
        },
    ):
        (latitude, longitude), extra = row.pop("location") or (None, None), row.pop(
            "extra"
        )
        yield row | {
            "extra_channel": text(at(extra, "0.channel")),
            "latitude": latitude,
            "longitude": longitude,
        }


def _declared_specs(landed):
    first_spec_by_table = {
        spec["table_name"]: spec for spec in reversed(landed.table("sync_tables"))
    }
    return {
        name: spec
        for name, spec in first_spec_by_table.items()
        if spec["field_list"] is not None
    }


def validate_feed_rejects(landed):
    def is_empty(record, field, fields):
        value = at(record, field["name"])
        children = [f for f in fields if f["name"].rpartition(".")[0] == field["name"]]
        return value is None or (
            field["type"] == "struct"
            and isinstance(value, dict)
            and all(is_empty(record, f, fields) for f in children)
        )

    def find_violations(feed_row, record, spec):
        fields = spec["field_list"]
        if not isinstance(record, dict):
            return {("not_object", None)}
        if feed_row["is_delete"]:
            return {
                ("delete_without_key", key)
                for key in spec["primary_keys"] or []
                if at(record, key) is None
            }
        missing = [
            f["name"] for f in fields if f["required"] and at(record, f["name"]) is None
        ]
        violations = {
            ("required_null", n)
            for n in missing
            if "." not in n or isinstance(at(record, n.rpartition(".")[0]), dict)
        }
        return violations | (
            {("all_null", None)}
            if all(is_empty(record, f, fields) for f in fields if "." not in f["name"])
            else set()
        )

    for table, spec in _declared_specs(landed).items():
        for feed_row, record in landed.feed(table):
            for reason, path in find_violations(feed_row, record, spec):
                yield {
                    "record_id": feed_row["record_id"],
                    "problem": reason,
                    "field_path": path,
                    "table_name": table,
                }


def schema_drift_report(landed):
    def walk_fields(value, prefix=""):
        for key, child in value.items() if isinstance(value, dict) else ():
            yield prefix + key, child
            yield from walk_fields(child, f"{prefix}{key}.")

    for table, spec in _declared_specs(landed).items():
        record_counts, null_counts, field_types = (
            Counter(),
            Counter(),
            {field["name"]: field["type"] for field in spec["field_list"]},
        )
        for _, record in landed.feed(table):
            record_counts.update({path for path, _ in walk_fields(record)})
            null_counts.update(
                {path for path, value in walk_fields(record) if value is None}
            )
        for path in {*record_counts, *field_types} if landed.feed(table) else ():
            in_map_or_variant = any(
                path.startswith(f"{name}.") and dtype in ("map", "variant")
                for name, dtype in field_types.items()
            )
            status = (
                ("matching" if record_counts[path] else "never_seen")
                if path in field_types
                else ("covered" if in_map_or_variant else "undeclared")
            )
            yield {
                "table_name": table,
                "field_path": path,
                "status": status,
                "record_count": record_counts[path],
                "null_count": null_counts[path],
            }
