"""Data quality checks for the mart, and audits of staged data and the effects of cleaning."""
