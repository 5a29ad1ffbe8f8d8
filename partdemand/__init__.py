"""Supply and demand analytics for electronic components, built on PySpark."""

__version__ = "0.1.0"
