"""Carriers and their service codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from parcelshift.functions.columns import Expression, as_column, classify, indicator

# Billed service codes by carrier.
SERVICES = {
    "fedex": ("FDXGD", "FDXON", "FDXHD", "FDXST", "FDX2D"),
    "ontrac": ("ONTRGD",),
    "usps": ("USPS1C", "FIRST", "USPS1CHJ"),
}
AIR_SERVICES = ("FDXON", "FDXST", "FDX2D")
ALL_SERVICES = tuple(code for codes in SERVICES.values() for code in codes)


def carrier_family(service_code: Expression) -> Column:
    """Map a service code to its carrier, or to ``unknown`` if there is no exact match."""
    return coalesce(classify(service_code, SERVICES), lit("unknown"))


def ground_mode(service_code: Expression) -> Column:
    return indicator(~as_column(service_code).isin(*AIR_SERVICES))
