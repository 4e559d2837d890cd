"""salesgate: a Spark-native quality gate and analytics library for daily pharmacy sales extracts.

Wide daily extracts are reshaped into long rows, every row is tagged with the first quality rule it
fails (or none), failures are quarantined with their reason instead of being dropped, and the clean
rows feed monthly trend, gap, point-of-sale and data-quality reports. Every step is a DataFrame
transformation, so the work is partitioned and shuffled by Spark and grows with the cluster.
"""

__all__ = ["constants"]
