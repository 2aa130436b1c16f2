"""Fixed settings of the marketplace job: output columns, label map, search facets and caps.

Everything here becomes a literal in Spark plans, so operators never read files for their
configuration at run time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The 60 columns of the listings table, in their stored order.
OUTPUT_COLUMNS: tuple[str, ...] = (
    "date_scraped", "source", "source_id", "ad_url", "ad_title", "ad_img", "record_id",
    "model_orig_variant", "make_orig", "model_orig", "model_orig_details", "price", "currency",
    "mileage", "mileage_unit", "production_year", "chassis_no", "engine_no", "body_no",
    "condition", "color_exterior", "color_interior", "country", "region",
    "location_country_code", "location_zip", "location_city", "bodystyle", "engine",
    "transmission", "drive_type", "gears", "driver_side", "auction_house", "auction_event", "kw",
    "hp", "cylinders_volume", "cylinders_number", "seats", "doors", "bodyColorOriginal",
    "upholstery", "weight", "options", "description", "seller_id", "seller_isDealer",
    "seller_link", "seller_phone", "source_makeID", "source_modelID", "vehicle_type",
    "vehicle_hsnTsn", "vehicle_originalMarket", "vehicle_hadAccident",
    "vehicle_hasFullServiceHistory", "vehicle_noOfPreviousOwners", "seller_type",
    "seller_companyName",
)

# Detail-page section label -> output column. Card field names map to themselves.
LABEL_MAP: dict[str, str] = {
    "ad_title": "ad_title",
    "make_orig": "make_orig",
    "model_orig": "model_orig",
    "price": "price",
    "mileage": "mileage",
    "kw": "kw",
    "hp": "hp",
    "Body type": "bodystyle",
    "Type": "condition",
    "Drivetrain": "drive_type",
    "Seats": "seats",
    "Doors": "doors",
    "Country version": "country",
    "Offer number": "source_id",
    "First registration": "production_year",
    "Gearbox": "transmission",
    "Engine size": "cylinders_volume",
    "Gears": "gears",
    "Cylinders": "cylinders_number",
    "Empty weight": "weight",
    "Manufacturer colour": "color_exterior",
    "Upholstery colour": "color_interior",
}

# Detail-page sections in merge order; the equipment section is nested whole under "options".
SECTIONS: tuple[str, ...] = (
    "basic-details-section",
    "listing-history-section",
    "technical-details-section",
    "equipment-section",
    "color-section",
    "seller-notes-section",
)
EQUIPMENT_SECTION = "equipment-section"

# Search facets: body types in the site's order, then gearbox codes.
BODY_TYPES: tuple[str, ...] = (
    "compact", "convertible", "coupe", "suv/off-road/pick-up", "station-wagon", "sedans", "van",
    "transporter", "other",
)
GEARS: tuple[str, ...] = ("A", "M", "S")
FIRST_YEAR = 1940

# Fixed search filters: seller countries, car adverts only, new or used, undamaged, minimum price.
COUNTRIES: tuple[str, ...] = ("D", "A", "B", "E", "F", "I", "L", "NL")
STATES: tuple[str, ...] = ("N", "U")
KIND = "C"
MIN_PRICE = 20000

# Embedded-JSON fields whose zero value counts as "no value" when sources are merged.
NUMERIC_JSON_COLUMNS: tuple[str, ...] = (
    "price", "mileage", "seats", "doors", "kw", "hp", "gears", "cylinders_number",
    "cylinders_volume", "vehicle_noOfPreviousOwners", "source_makeID", "source_modelID",
    "seller_id",
)

# Whole values that never count as a usable field value, and those that don't in the embedded JSON only.
UNUSABLE_TEXT: tuple[str, ...] = ("", "None", "null")
UNUSABLE_JSON: tuple[str, ...] = ("false", "{}", "[]")

# Whole values that the loader turns into null.
NULL_PLACEHOLDERS: tuple[str, ...] = ("None", "nan")


@dataclass(frozen=True)
class SiteConfig:
    """Settings of one marketplace run. Defaults describe the site the job was written for."""

    base_url: str = "https://www.autoplatz.example"
    source: str = "autoplatz"
    currency: str = "Euro"
    mileage_unit: str = "KM"
    cap: int = 400
    guard: int = 100_000
    page_fallback: int = 20
    row_lo: int = 1
    row_hi: int = 12_666
    max_attempts: int = 3
    run_date: dt.date = field(default_factory=lambda: dt.date(2026, 12, 14))

    def search_query(self) -> str:
        """Fixed query-string part of every search URL, before the year filter."""
        return "atype=C&cy=" + "%2C".join(COUNTRIES) + "&damaged_listing=exclude&desc=1"

    def search_tail(self) -> str:
        """Fixed query-string part after the year filter."""
        return "&powertype=kw&pricefrom=%d&sort=age&ustate=%s" % (MIN_PRICE, "%2C".join(STATES))


DEFAULT = SiteConfig()
