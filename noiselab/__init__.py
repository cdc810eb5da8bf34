"""noiselab: aircraft-noise analytics on Spark.

Noise events measured at monitoring stations, daily weather and a fleet
register are cleaned and analysed with plain DataFrame operations. Every
analysis is a function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
