"""End-to-end jobs: feature tables, model fits, evaluations and forecasts."""
