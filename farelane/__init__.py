"""farelane: train, publish and apply taxi-fare regression models on Spark.

Every row-level step is a Spark DataFrame or ``pyspark.ml`` operation; only
aggregates (bucket counts, category lists, moments, split histograms and
metrics) ever reach the Spark driver.
"""

__version__ = "0.1.0"
