"""Purchase-propensity modelling on Spark, from raw sales ingestion to score serving."""

__version__ = "0.1.0"
