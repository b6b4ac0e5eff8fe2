"""Reference implementations of the cleaned views of the master and incoming tables."""


def _make_field_selector(*fields):
    def select_fields(data):
        tagged_rows = [("master", m.master_row, m) for m in data.master] + [
            ("incoming", r.row_id, r) for r in data.incoming
        ]
        return [
            (side, row_id, *(getattr(row, field) for field in fields))
            for side, row_id, row in tagged_rows
        ]

    return select_fields


clean_locations = _make_field_selector("zip", "name", "address", "key", "lat", "lon")
clean_zip = _make_field_selector("postal_code", "zip")
clean_name = _make_field_selector("customer_desc", "name")
clean_address = _make_field_selector("raw_address", "address")
composite_key = _make_field_selector("key")


def clean_coordinates(data):
    return [
        (side, row_id, *exact, *rounded)
        for side, row_id, exact, *rounded in _make_field_selector(
            "exact", "lat", "lon"
        )(data)
    ]
