"""Clean, profile, analyse and price rental listings with PySpark."""

__version__ = "0.1.0"
