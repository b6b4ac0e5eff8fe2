"""Column roles that map location fields to a table's column names."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


class ColumnRoleError(ValueError):
    """Raised when a table's columns do not match its configured roles."""


@dataclass(frozen=True)
class LocationColumns:
    """Mapping from each role to its column name in one table.

    ``row`` is a unique, non-null key; if omitted, row order is used instead. In a master table, ties are
    broken by the lowest ``row``, and ``customer`` names the id column assigned to matched rows.
    """

    zip: str
    name: str
    address: str | None = None
    lat: str | None = None
    lon: str | None = None
    row: str | None = None
    customer: str | None = None

    def __post_init__(self) -> None:
        for role in ("zip", "name"):
            if not getattr(self, role):
                raise ColumnRoleError(f"the {role} role must name a column")

    @property
    def has_coordinates(self) -> bool:
        return bool(self.lat and self.lon)

    def shared_with(self, other: "LocationColumns") -> "LocationColumns":
        """Return a copy that keeps the address and coordinate roles only if both tables define them."""
        both_have_coordinates = self.has_coordinates and other.has_coordinates
        return replace(
            self,
            address=self.address if other.address else None,
            lat=self.lat if both_have_coordinates else None,
            lon=self.lon if both_have_coordinates else None,
        )

    def check(self, columns: list[str], side: str) -> None:
        require_columns(columns, filter(None, astuple(self)), side)


MASTER_COLUMNS = LocationColumns(
    zip="postal_code",
    name="customer_desc",
    address="street_address",
    lat="latitude_coordinate",
    lon="longitude_coordinate",
    row="master_row",
    customer="customer_id",
)
INCOMING_COLUMNS = LocationColumns(
    zip="postal_code",
    name="customer_desc",
    address="street_address_line_1",
    lat="latitude",
    lon="longitude",
    row="row_id",
)


def column(name: str) -> Column:
    """Return a column reference with the name escaped, so it may contain dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(columns: list[str], required: Iterable[str], side: str) -> None:
    """Fail fast if any required column is missing or duplicated."""
    invalid = [name for name in required if columns.count(name) != 1]
    if invalid:
        raise ColumnRoleError(
            f"the {side} table needs exactly one column for each of {invalid}; it has {columns}"
        )
