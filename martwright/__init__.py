"""A retail order data mart on Apache Spark that builds dimensions, facts, reports and models from source CSV files."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
