"""Read-only data quality checks, profiles, audits and previews."""
