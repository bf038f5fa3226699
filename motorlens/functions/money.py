"""Rebate, loan and depreciation formulas as column expressions.

Money is rounded to 2 places, half away from zero (Spark's ``round``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorlens.policy import COE_LIFE_MONTHS, LOANS, REBATES, LoanPolicy, RebatePolicy


def parf_amount(arf: Column, age: Column, policy: RebatePolicy = REBATES) -> Column:
    """Unrounded PARF rebate; null arf with an age inside the tiers gives null."""
    expr = None
    for limit, share in policy.tiers:
        cond = age < F.lit(limit)
        value = arf * F.lit(share)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(0.0))


def coe_amount(coe: Column, months_left: Column) -> Column:
    """Unrounded COE rebate: the unused share of the certificate; null months count as 0."""
    return coe * F.greatest(F.coalesce(months_left, F.lit(0.0)), F.lit(0.0)) / F.lit(COE_LIFE_MONTHS)


def loan_share(omv: Column, policy: LoanPolicy = LOANS) -> Column:
    """Loan ceiling as a share of price: the higher share only for a known low OMV."""
    return F.when(omv <= F.lit(policy.omv_threshold), F.lit(policy.low_omv_loan_pct)).otherwise(
        F.lit(policy.high_omv_loan_pct)
    )


def loan_amount(price: Column, omv: Column, policy: LoanPolicy = LOANS) -> Column:
    return F.round(price * loan_share(omv, policy), 2)


def monthly_installment(loan: Column, policy: LoanPolicy = LOANS) -> Column:
    return F.round(loan * F.lit(policy.payable_factor) / F.lit(policy.tenure_months), 2)


def total_interest(loan: Column, policy: LoanPolicy = LOANS) -> Column:
    return F.round(loan * F.lit(policy.interest_factor), 2)


def monthly_depreciation(price: Column, scrap_value: Column, months_left: Column) -> Column:
    """Value lost per remaining certificate month; null unless months are positive."""
    return F.when(months_left > 0, F.round((price - scrap_value) / months_left, 2))
