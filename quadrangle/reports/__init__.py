"""Report queries for the dashboard pages.

Reports do not deduplicate fact rows: campuses that share an opeid and rows that were loaded twice
are all included. Aggregate reports avoid join fan-out by pre-aggregating each fact table per opeid
and weighting those totals.
"""
