"""Tenure bands: left-closed for cohort reports, right-closed for profiling charts."""

from pyspark.sql import Column

from tenurescope.functions.cases import first_match, right_closed_bin

# Cohort band labels and their exclusive upper bounds in months. The last band is unbounded.
COHORT_BANDS = (
    "0-3 months",
    "3-12 months",
    "1-2 years",
    "2-3 years",
    "3-4 years",
    "4+ years",
)
COHORT_LIMITS = (3, 12, 24, 36, 48)

# Chart band labels and their bin edges in months.
CHART_BANDS = ("0-3m", "3-12m", "1-2yr", "2-3yr", "3-4yr", "4+yr")
CHART_EDGES = (0, 3, 12, 24, 36, 48, 999)

# Inclusive tenure ranges, in months, where attrition peaks.
FIRST_YEAR_SPIKE = (10, 14)
FOURTH_YEAR_SPIKE = (34, 50)


def cohort_band(tenure: Column, numbered: bool = False) -> Column:
    """Return the left-closed cohort band for the tenure. Null falls into the last band.

    Numbered labels, such as "2. 3-12 months", sort correctly as strings in a dashboard.
    """
    labels = [
        f"{n}. {band}" if numbered else band for n, band in enumerate(COHORT_BANDS, 1)
    ]
    cases = (
        (tenure < upper_bound, label)
        for upper_bound, label in zip(COHORT_LIMITS, labels)
    )
    return first_match(cases, default=labels[-1])


def chart_band(tenure: Column) -> Column:
    """Return the right-closed chart band for the tenure; null for 0 and out-of-range values."""
    return right_closed_bin(tenure, CHART_EDGES, CHART_BANDS)
