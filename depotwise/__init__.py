"""PySpark data warehouse ETL for a retail chain's branches, defective stock and suppliers."""

__version__ = "0.1.0"
