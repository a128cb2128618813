"""runlens: explain slow end-of-day risk batches on Spark.

Two toolkits share this package:

* cost anomalies: roll instrument CPU measurements up to batches, flag abnormal
  batches with rolling statistics, and score the instruments responsible by
  comparing them with their peers and with their own history;
* job delays: turn job-scheduler text exports into a dependency graph and a run
  history, find the critical path to every final job, and rank its jobs by delay.

Every operator is a plain function from DataFrames to DataFrames, so it composes
with ``DataFrame.transform`` and stays a lazy Spark plan until an action runs.
"""

__version__ = "0.1.0"
