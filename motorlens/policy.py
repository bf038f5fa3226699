"""Business rules of the used-car market, defined once.

Every rate, tier and threshold the operators use lives here so a change of
rule is a change of one value. Operators take these as default arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Date against which ages and remaining certificate life are measured.
DEFAULT_AS_OF = dt.date(2026, 1, 30)

# A certificate of entitlement (COE) is valid for ten years from registration.
COE_LIFE_YEARS = 10
COE_LIFE_DAYS = 3652.5
DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30.44
COE_LIFE_MONTHS = 120


@dataclass(frozen=True)
class RebatePolicy:
    """PARF rebate: share of the registration fee (ARF) refunded by age.

    Each tier is (age limit in years, share); a car strictly younger than the
    limit of the first matching tier gets that share, older cars get nothing.
    """

    # PARF rebate tiers: under 5 years 75 %, under 6 70 %, under 7 65 %,
    # under 8 60 %, under 9 55 %, under 10 50 %.
    tiers: tuple[tuple[float, float], ...] = (
        (5, 0.75),
        (6, 0.70),
        (7, 0.65),
        (8, 0.60),
        (9, 0.55),
        (10, 0.50),
    )


@dataclass(frozen=True)
class LoanPolicy:
    """Car loan rules: the loan ceiling depends on the open market value."""

    omv_threshold: float = 20000.0
    low_omv_loan_pct: float = 0.70
    high_omv_loan_pct: float = 0.60
    annual_flat_rate: float = 0.0278
    tenure_months: int = 84

    @property
    def interest_factor(self) -> float:
        """Total flat interest over the tenure as a share of the loan."""
        return round(self.annual_flat_rate * self.tenure_months / 12, 10)

    @property
    def payable_factor(self) -> float:
        """Loan plus interest as a multiple of the loan."""
        return round(1 + self.interest_factor, 10)


@dataclass(frozen=True)
class DealPolicy:
    """A listing is a deal or overpriced when the model price differs by more
    than this many percent of the asking price."""

    threshold_pct: float = 15.0


@dataclass(frozen=True)
class RecommendPolicy:
    """Defaults for replacement recommendations."""

    features: tuple[str, ...] = ("engine_cap", "power", "curb_weight", "mileage", "car_age_years")
    default_min_coe_months: int = 60


REBATES = RebatePolicy()
LOANS = LoanPolicy()
DEALS = DealPolicy()
RECOMMEND = RecommendPolicy()

# Renewal price category used by the renewal view (categories A, B, C, E).
DEFAULT_RENEWAL_CATEGORY = "A"

# Auction class whose premiums price a listing's certificate at registration.
REGISTRATION_PREMIUM_CLASS = "Category B"


@dataclass(frozen=True)
class ChecklistPolicy:
    """Data validation checklist for a collection run."""

    min_rows: int = 10000
    max_duplicate_share: float = 0.05
    price_low: float = 50000.0
    price_high: float = 500000.0
    min_price_in_range_share: float = 0.5
    max_mileage: float = 500000.0


CHECKLIST = ChecklistPolicy()


@dataclass(frozen=True)
class ProgressPolicy:
    """Collection progress target and milestones."""

    target_rows: int = 10000
    milestones: tuple[int, ...] = field(default=(1000, 2500, 5000, 7500, 10000))
    near_share: float = 0.9
    moving_window_buckets: int = 10
