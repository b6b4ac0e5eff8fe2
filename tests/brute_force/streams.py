"""Expected final state of the streaming jobs after all input rows are processed."""

from datetime import timedelta

from tests.brute_force.data import group_by_zip, cleaned, find_duplicate_match
from tests.brute_force.files import feeds, parse_record
from tests.brute_force.linkage import match_projection
from tests.brute_force.reports import outcomes
from tests.brute_force.upkeep import build_change_logs
from tests.brute_force.values import group_by

stream_match_locations = match_projection


def stream_match_rates(data):
    timestamped = [(r, m) for r, m in data.linked if r.observed_at]
    result = []
    for key, pairs in group_by(
        timestamped, lambda pair: (pair[0].observed_at.date(), pair[0].source_system)
    ).items():
        n_geo, n_address, _ = outcomes(m for _, m in pairs)
        result.append(
            (*key, len(pairs), n_geo, n_address, (n_geo + n_address) / len(pairs))
        )
    return result


def stream_pending_matches(data):
    changes_by_zip = group_by_zip(
        cleaned(change) for change in data.changes if not change.is_deleted
    )
    return [
        (r.row_id, c.change_id, c.customer_id, c.changed_at, m.tier, m.score)
        for r in data.unmatched
        for c in changes_by_zip.get(r.zip, [])
        if r.observed_at
        and timedelta(0) <= c.changed_at - r.observed_at <= timedelta(hours=168)
        and (m := find_duplicate_match(r, c))
    ]


def stream_feed_ingest(data):
    valid_feeds = {name: feed for name, feed in feeds(data).items() if feed.is_valid}

    def get_feed_and_status(r):
        return r.feed, (
            parse_record(r.record_text, len(valid_feeds[r.feed].header))[0]
            if r.feed in valid_feeds
            else "invalid_feed"
        )

    groups = group_by(data.table("feed_records", "record_id"), get_feed_and_status)
    return [
        (*key, len(records), records[-1].record_id) for key, records in groups.items()
    ]


def stream_master_index(data):
    result = []
    for customer, log in build_change_logs(data).items():
        latest = log[-1]
        fields = (
            [None] * 5
            if latest.is_deleted
            else [latest.zip, latest.name, latest.key, latest.lat, latest.lon]
        )
        result.append(
            (
                customer,
                not latest.is_deleted,
                *fields,
                sum(change.change_id is not None for change in log),
            )
        )
    return result
