"""Select the fulfillment sites that are eligible for a study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from parcelshift.functions.text import trim_whitespace
from parcelshift.operators.joins import broadcast_if_small, lookup_join
from parcelshift.settings import Scope

# Maximum number of codes to inline as an IN filter. Larger sets use an equivalent semi join.
_MAX_IN_LIST_CODES = 128


def eligible_sites(locations: DataFrame, scope: Scope) -> DataFrame:
    """Return the business unit's active, standard, non-denied sites plus any forced sites, without deduplicating."""
    site = col("site")
    is_eligible = (
        col("fulfillment_active")
        & (coalesce("location_warehouse_type", lit(0)) == 0)
        & (col("location_active_warehouse") == 1)
        & (col("product_company_description") == scope.business_unit)
        & site.isNotNull()
        & ~site.isin(*scope.denied_sites)
    )
    return (
        locations.withColumn("site", trim_whitespace("location_code"))
        .filter(is_eligible | site.isin(*scope.forced_sites))
        .select("location_key", "site")
    )


class SiteNetwork:
    """The distinct ``codes`` of the eligible sites. Filtering costs one hash lookup per row for any number of sites."""

    def __init__(self, locations: DataFrame, scope: Scope) -> None:
        self.codes = eligible_sites(locations, scope).select("site").distinct()
        self._first_codes = sorted(
            row.site for row in self.codes.take(_MAX_IN_LIST_CODES + 1)
        )
        if len(self._first_codes) > _MAX_IN_LIST_CODES:
            self.codes = broadcast_if_small(self.codes)

    def keep_eligible(self, df: DataFrame, site_col: str) -> DataFrame:
        """Filter to rows from eligible sites and add the trimmed site code as ``site``."""
        df = df.withColumn("site", trim_whitespace(site_col))
        if len(self._first_codes) <= _MAX_IN_LIST_CODES:
            return df.filter(col("site").isin(*self._first_codes))
        return lookup_join(df, self.codes, ["site"], "left_semi").select(*df.columns)
