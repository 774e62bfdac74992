"""Search-log analytics and learning to rank on Apache Spark."""

__version__ = "0.1.0"
