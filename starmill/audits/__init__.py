"""Source data quality audits: rejected rows, silently dropped rows and likely data entry errors."""
