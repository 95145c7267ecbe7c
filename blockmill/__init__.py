"""Index, warehouse and analyse EVM chain data with Apache Spark."""

__version__ = "0.1.0"
