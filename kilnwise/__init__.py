"""kilnwise: defect-rate analytics for a heat-treatment line, built on Spark.

Raw furnace readings and inspection counts become weighted per-lot feature
tables; boosted-tree models of the defect rate are trained, explained with
tree Shapley values and searched for the process settings with the lowest
predicted defect rate. Every stage is a DataFrame job.
"""

__version__ = "0.1.0"
