"""wattsight: telemetry feature engineering, model training and fault scoring on Spark.

Two jobs are covered:

* a bandwidth job over a network quality-of-service log: clean and encode the
  log, split it reproducibly, train and compare regressors of allocated
  bandwidth, and report on logged forecasts;
* a power-grid job over three-phase meter readings: validate and de-duplicate
  readings, classify faults with a deployed dense network in batch and on
  streams, store the results as a time-series table and audit them against a
  threshold rule.

Everything runs as DataFrame plans; NumPy is used inside tasks only for the
matrix work of the neural, kernel and neighbour models.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "models"]
