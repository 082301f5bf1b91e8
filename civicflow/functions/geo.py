"""Coordinates: parsing, the city bounding box and borough lookup by ZIP prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import strip_ws

# City bounding box, bounds included.
LAT_MIN, LAT_MAX = 40.5, 40.9
LON_MIN, LON_MAX = -74.3, -73.7

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Borough by the first three characters of the ZIP code.
ZIP_PREFIX_BOROUGH = {
    "100": "MANHATTAN", "101": "MANHATTAN", "102": "MANHATTAN",
    "103": "STATEN ISLAND",
    "104": "BRONX",
    "112": "BROOKLYN",
    "111": "QUEENS", "113": "QUEENS", "114": "QUEENS", "116": "QUEENS",
}


def parse_coordinate(c: Column) -> Column:
    """Trimmed decimal text -> DOUBLE; anything unreadable or non-finite -> NULL."""
    t = strip_ws(c)
    d = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def in_city_box(lat: Column, lon: Column) -> Column:
    """True inside the box (bounds included); NULL coordinates give false."""
    return F.coalesce(lat.between(LAT_MIN, LAT_MAX) & lon.between(LON_MIN, LON_MAX), F.lit(False))


def borough_from_zip(zip_text: Column) -> Column:
    """Borough for a ZIP written as text; NULL for unknown prefixes, short or missing ZIPs."""
    lookup = F.create_map(*[F.lit(x) for kv in ZIP_PREFIX_BOROUGH.items() for x in kv])
    prefix = F.when(F.length(zip_text) >= 3, F.substring(zip_text, 1, 3))
    return F.try_element_at(lookup, prefix)


def to_stored_coordinate(d: Column) -> Column:
    """Round half away from zero to 6 places and store as DECIMAL(9,6)."""
    return F.round(d.cast("decimal(20,10)"), 6).cast("decimal(9,6)")
