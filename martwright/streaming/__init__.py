"""Structured Streaming jobs. They never drop late data, and each resumes exactly where it stopped.

Each ``start_*`` function returns the running query. With an ``every`` trigger interval such as '1 minute', the query
runs indefinitely; without one, it processes the available data and stops.
"""
