"""Reference implementations of raw feed parsing and linkage."""

import re
from types import SimpleNamespace

from tests.brute_force.data import best, by_address, by_geo, group_by_zip, cleaned
from tests.brute_force.linkage import match_locations
from tests.brute_force.values import NUMBER_PATTERN, group_by

NULL_TOKENS = set(
    ",NA,N/A,n/a,NULL,null,None,NaN,nan,-NaN,-nan,<NA>,#NA,#N/A,#N/A N/A,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(
        ","
    )
)


def split_record(text):
    """Split a CSV record into fields, one character at a time. Return None if it is malformed."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "closed" or char in "\r\n":
            return None
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def parse_record(text, num_columns):
    if not (text or "").strip(" \t"):
        return "blank", None
    fields = split_record(text)
    if fields is None or len(fields) > num_columns:
        return "malformed", None
    return "ok", [None if field in NULL_TOKENS else field for field in fields] + [
        None
    ] * (num_columns - len(fields))


def feeds(data):
    feed_configs = {feed.feed: feed for feed in data.table("feeds", "feed")}
    for feed in feed_configs.values():
        feed.header = feed.header_line.split(",")
        feed.roles = (
            feed.zip_col,
            feed.name_col,
            feed.address_col,
            feed.lat_col,
            feed.long_col,
        )
        feed.tolerance = (
            3 if feed.lat_long_tolerance is None else feed.lat_long_tolerance
        )
        feed.is_valid = 0 <= feed.tolerance <= 10 and all(
            column is None or feed.header.count(column) == 1 for column in feed.roles
        )
    return feed_configs


def csv_scan(data):
    feed_configs = feeds(data)
    records = data.table("feed_records", "record_id")
    return [
        (
            r.record_id,
            r.feed,
            *parse_record(r.record_text, len(feed_configs[r.feed].header)),
        )
        for r in records
        if r.feed in feed_configs
    ]


def bind_columns(data):
    feed_configs, result = feeds(data), []
    for record_id, feed_name, status, fields in csv_scan(data):
        feed = feed_configs[feed_name]
        if status == "ok" and feed.is_valid:
            unmapped_values = [
                value
                for column, value in zip(feed.header, fields)
                if column not in feed.roles
            ]
            result.append(
                (
                    record_id,
                    feed_name,
                    *map(dict(zip(feed.header, fields)).get, feed.roles),
                    unmapped_values,
                )
            )
    return result


def feed_linkage_job(data):
    feed_configs, result = feeds(data), []
    for feed_name, records in group_by(
        bind_columns(data), lambda record: record[1]
    ).items():
        feed = feed_configs[feed_name]
        masters_by_zip = group_by_zip(
            cleaned(m, int(feed.tolerance)) for m in data.candidates
        )
        for record_id, _, *fields in records:
            raw = dict(
                zip(
                    (
                        "postal_code",
                        "customer_desc",
                        "street_address",
                        "latitude",
                        "longitude",
                    ),
                    fields,
                )
            )
            row = cleaned(SimpleNamespace(**raw), int(feed.tolerance))
            match = best(
                by_geo(row, masters_by_zip)
                or (feed.address_col is not None and by_address(row, masters_by_zip))
            )
            if match or feed.keep_all:
                result.append((record_id, feed_name, *match.record))
    return result


def feed_columns(data):
    """Return the non-null values, profile and configured role of every feed column."""
    type_checks = {
        "boolean": lambda value: value.lower() in ("true", "false"),
        "bigint": lambda value: re.fullmatch("[+-]?[0-9]+", value.strip())
        and -(2**63) <= int(value) < 2**63,
        "double": lambda value: bool(NUMBER_PATTERN.fullmatch(value.strip())),
    }
    records_by_feed = group_by(
        data.table("feed_records", "record_id"), lambda record: record.feed
    )
    columns = []
    for feed_name, feed in feeds(data).items():
        record_texts = (
            record.record_text
            for record in records_by_feed.get(feed_name, [])
            if record.record_text != feed.header_line
        )
        records = [
            fields
            for text in record_texts
            if (fields := parse_record(text, len(feed.header))[1])
        ]
        roles = dict(zip(feed.roles, ("zip", "name", "address", "lat", "lon")))
        for col_index, col_name in enumerate(feed.header):
            values = [
                fields[col_index] for fields in records if fields[col_index] is not None
            ]
            inferred_type = next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if values and all(map(check, values))
                ),
                "string",
            )
            profile = (
                feed_name,
                col_index + 1,
                col_name,
                len(values),
                sum(map(type_checks["double"], values)),
                inferred_type,
            )
            role = roles.get(col_name)
            is_evaluable = feed.is_valid and len(records) >= 50
            columns.append(
                SimpleNamespace(
                    values=values, profile=profile, role=role, is_telling=is_evaluable
                )
            )
    return columns


def export_matches(data):
    return [
        tuple(None if value == "" else value for value in row)
        for row in match_locations(data)
    ]
