from collections import Counter

from tests.models.landed import last_landed
from tests.models.values import (
    at,
    double,
    each,
    first_non_empty,
    integer,
    listed,
    text,
    timestamp,
)

_BOOLEAN_STRINGS = dict.fromkeys(("true", "t", "yes", "y", "1"), True) | dict.fromkeys(
    ("false", "f", "no", "n", "0"), False
)


def _parse_bool(value, default):
    if isinstance(value, str):
        return _BOOLEAN_STRINGS.get(value.strip().lower(), default)
    return bool(value) if isinstance(value, (bool, int, float)) else default


def historian_readings_sync(landed):
    for page, stream in landed.records("historian", "recorded"):
        for item in listed(stream.get("Items")) or []:
            if text(stream.get("WebId")) and timestamp(at(item, "Timestamp")):
                value = item.get("Value")
                yield {
                    "page_id": page["page_id"],
                    "tag_webid": text(stream["WebId"]),
                    "ts": timestamp(item["Timestamp"]),
                    "value": float(value) if isinstance(value, bool) else double(value),
                    **{
                        key.lower(): _parse_bool(item.get(key), key == "Good")
                        for key in ("Good", "Questionable", "Substituted", "Annotated")
                    },
                    "units": text(item.get("UnitsAbbreviation", "")),
                }


def historian_hierarchy_sync(landed):
    def walk(node, parent_webid, depth):
        if webid := text(at(node, "WebId")):
            yield {
                "element_webid": webid,
                "parent_webid": parent_webid,
                "depth": depth,
                "name": text(node.get("Name", "")),
                "template_name": text(node.get("TemplateName", "")),
                "category_names": each(node.get("CategoryNames"), "", text) or [],
            }
            for child in listed(node.get("Elements")) or []:
                yield from walk(child, webid, depth + 1)

    return last_landed(
        (
            row
            for _, root in landed.listing("historian", "elements")
            for row in walk(root, "", 0)
        ),
        "element_webid",
    )


def _points(landed):
    points = (
        record | {"webid": first_non_empty(record.get("WebId"))}
        for _, record in landed.listing("historian", "points")
    )
    return last_landed(points, "webid")


def historian_maps_to_rows(landed):
    def explode_map(entity_type, record, field):
        for key, value in (
            record[field].items() if isinstance(record.get(field), dict) else ()
        ):
            if value is not None or entity_type == "table_row":
                row_key = {
                    "entity_type": entity_type,
                    "webid": record["webid"],
                    "row_index": record.get("row_index"),
                }
                yield row_key | {"entry_key": key, "entry_value": text(value) or ""}

    rows = (
        record
        | {"webid": page["parent_path"], "row_index": integer(record.get("Index"))}
        for page, record in landed.listing("historian", "table_rows")
    )
    for point in _points(landed):
        yield from explode_map("point", point, "Links")
    for row in last_landed(rows, "webid row_index"):
        yield from explode_map("table_row", row, "Columns")


def point_type_catalog(landed):
    counts = Counter()
    for point in _points(landed):
        descriptor, units = (
            (text(point.get(key)) or "").strip()
            for key in ("Descriptor", "EngineeringUnits")
        )
        counts[descriptor.split(" ")[0] or "Unknown", units] += 1
    for position, (point_type, units) in enumerate(
        sorted(counts, key=lambda key: (-counts[key], key)), 1
    ):
        yield {
            "point_type": point_type,
            "engineering_units": units,
            "count_points": counts[point_type, units],
            "sort_position": position,
        }
