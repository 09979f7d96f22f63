"""riskpanel: Spark jobs for risk analytics on grouped, survey-weighted, period-by-period panels.

The package assembles a leak-free unit-level feature panel from raw deliveries and
per-period dimensions, profiles it with weighted statistics, trains and validates
classifiers with group-aware and out-of-time splits, evaluates and explains the
predictions, and turns them into group rankings, segments and missed-target alerts.

Every job is a DataFrame plan (or a ``pyspark.ml`` pipeline) so that Spark
partitions, shuffles and spills the work; nothing passes whole through the driver.
"""

__all__ = ["session", "spec"]
