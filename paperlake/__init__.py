"""paperlake: a Spark-native lake and warehouse for a research-paper catalogue.

The catalogue arrives as weekly JSON dumps of papers, paper-to-code links,
datasets, leaderboards and methods. paperlake lands the dumps as raw Parquet,
cleans them into a processed zone, builds five warehouse marts and computes the
dashboard analyses and data-quality reports on top of them. Every step is a
Spark DataFrame job, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
