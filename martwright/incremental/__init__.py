"""Incremental loads that merge new rows into stored tables instead of rebuilding them."""
