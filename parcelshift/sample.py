"""Study settings for the sample retailer dataset used in the tests and examples.

Jobs default to these settings when called without a study. A custom ``Study`` does not inherit any of them.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from parcelshift.settings import CostRules, Period, Reports, Scope, Study

SAMPLE_STUDY = Study(
    control=Period("control", date(2023, 9, 2), date(2023, 9, 6)),
    treatment=Period("treatment", date(2023, 9, 11), date(2023, 9, 15)),
    scope=Scope(
        denied_sites=("VOID0",),
        forced_sites=("KELP2",),
        foreign_accounts=("X901", "X902", "X903", "X904", "X905"),
    ),
    cost_rules=CostRules(
        site_rates={
            "ALDR1": 1.00,
            "BRCH1": 1.00,
            "CEDR1": 1.00,
            "DGWD1": 1.05,
            "ELMS2": 1.05,
        }
    ),
    reports=Reports(
        as_of=date(2023, 9, 26),
        costs=(date(2023, 8, 21), date(2023, 9, 25)),
        spend=(date(2023, 8, 28), date(2023, 10, 1)),
    ),
)

WEEKLY_SAMPLE_STUDY = replace(
    SAMPLE_STUDY,
    control=Period("control", date(2023, 8, 28), date(2023, 9, 11)),
    treatment=Period("treatment", date(2023, 9, 11), date(2023, 9, 25)),
    weekly=True,
)
