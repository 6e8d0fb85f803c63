"""States and regions of the United States."""

from __future__ import annotations

from pyspark.sql import Column

from parcelshift.functions.columns import Expression, classify

# The 50 states and DC by region.
REGIONS = {
    "West": ("WA", "OR", "CA", "NV", "ID", "MT", "WY", "UT", "CO", "AK", "HI"),
    "Northeast": ("ME", "VT", "NY", "NH", "MA", "RI", "CT", "NJ", "PA"),
    "Midwest": ("ND", "SD", "NE", "KS", "MN", "IA", "MO", "WI", "IL", "MI", "IN", "OH"),
    "South": (
        "WV",
        "DC",
        "MD",
        "VA",
        "KY",
        "TN",
        "NC",
        "MS",
        "AR",
        "LA",
        "AL",
        "GA",
        "SC",
        "FL",
        "DE",
    ),
    "Southwest": ("AZ", "NM", "OK", "TX"),
}
STATES = tuple(sorted(state for states in REGIONS.values() for state in states))


def region(state_code: Expression) -> Column:
    """Map a state code to its region, returning null for territories and unknown codes."""
    return classify(state_code, REGIONS)
