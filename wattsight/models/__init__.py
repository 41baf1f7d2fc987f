"""Regressors and classifiers trained on DataFrames: MLlib tree ensembles and custom data-parallel models."""
