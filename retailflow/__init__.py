"""Point-of-sale data on Spark: load CSV extracts, keep reports current and export documents."""

__version__ = "0.1.0"
