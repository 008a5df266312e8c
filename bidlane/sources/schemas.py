"""Schema definitions for all input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Fail fast if `df` is missing any of `columns`, listing all missing columns in the error."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"Missing columns in {description}: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Table:
    """An input table's name and the SQL type of each column."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True)
class Feed(Table):
    """A table that is also ingested from CSV exports. Each export must contain the `required` columns."""

    dataset: str
    required: tuple[str, ...]
    times: tuple[str, ...]


OFFERS = Feed(
    name="freight_offers",
    dataset="offers",
    columns={
        "carrier_id": "string",
        "reference_number": "string",
        "created_on_hq": "string",
        "rate_usd": "double",
        "offer_type": "string",
        "self_serve": "boolean",
        "is_offer_approved": "boolean",
        "automatically_approved": "boolean",
        "manually_approved": "boolean",
        "was_ever_uncovered": "boolean",
        "covering_offer": "boolean",
        "load_delivered_from_offer": "boolean",
        "recommended_load": "boolean",
        "valid": "boolean",
    },
    required=(
        "carrier_id",
        "reference_number",
        "created_on_hq",
        "rate_usd",
        "offer_type",
        "load_delivered_from_offer",
    ),
    times=("created_on_hq",),
)

ORDERS = Feed(
    name="freight_orders",
    dataset="orders",
    columns={
        "reference_number": "string",
        "order_datetime_pst": "string",
        "pickup_deadline_pst": "string",
        "delivery_time_constraint": "string",
        "origin_3digit_zip": "string",
        "destination_3digit_zip": "string",
        "approximate_driving_route_mileage": "double",
        "palletized_linear_feet": "double",
        "fd_enabled": "boolean",
        "exclusive_use_requested": "boolean",
        "hazardous": "boolean",
        "reefer_allowed": "boolean",
        "straight_truck_allowed": "boolean",
        "load_bar_count": "double",
        "load_to_ride_requested": "boolean",
        "estimated_cost_at_order": "double",
        "transport_mode": "string",
    },
    required=(
        "reference_number",
        "order_datetime_pst",
        "pickup_deadline_pst",
        "origin_3digit_zip",
        "destination_3digit_zip",
        "approximate_driving_route_mileage",
        "palletized_linear_feet",
        "estimated_cost_at_order",
    ),
    times=("order_datetime_pst", "pickup_deadline_pst"),
)

EXPORT_FILES = Table(
    "export_files", {"file_name": "string", "dataset": "string", "csv_text": "string"}
)

CARRIER_REVIEWS = Table(
    "carrier_reviews",
    {
        "review_id": "bigint",
        "carrier_id": "string",
        "review_time": "string",
        "helpful": "string",
        "overall": "double",
    },
)

ZONE_VERTICES = Table(
    "zone_vertices",
    {
        "zip3": "string",
        "state_code": "string",
        "polygon_no": "int",
        "ring_no": "int",
        "vertex_no": "int",
        "lon": "double",
        "lat": "double",
    },
)

US_PLACES = Table(
    "us_places", {"zip3": "string", "city_name": "string", "state_code": "string"}
)

CA_PLACES = Table(
    "ca_places",
    {"postal_prefix": "string", "place_name": "string", "province_name": "string"},
)

HOLIDAYS = Table("holidays", {"holiday_date": "date", "calendar_code": "string"})
