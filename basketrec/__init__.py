"""Purchase-based product recommendations on Apache Spark, from raw transactions to evaluated top-N lists."""

__version__ = "0.1.0"
