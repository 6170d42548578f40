"""Analytics jobs that span the fact tables.

Unlike the dashboard reports, these count each institution once per year and treat a stored 0 as
"not reported".
"""
