"""flowlens: Spark-native analytics for network-flow intrusion detection.

The library ingests raw flow exports, profiles and cleans them, prunes redundant
features, draws reproducible stratified splits, rebalances classes, trains and
cross-validates classifiers and anomaly detectors, measures per-class quality and
false-alarm drift, explains predictions and turns scored flows into an alert
queue.  Every operator is a DataFrame -> DataFrame function that runs as a
distributed Spark job.
"""

__version__ = "0.1.0"
