"""Command-line interface: ``python -m martwright --warehouse LOCATION COMMAND``."""
