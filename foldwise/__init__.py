"""Feature engineering, classification and cross-validation for large datasets with PySpark."""

__version__ = "0.1.0"
