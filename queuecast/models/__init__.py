"""Regressors: gradient-boosted trees (Spark ML) and a small ReLU network trained on Spark."""
