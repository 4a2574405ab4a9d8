"""queuecast: feature engineering and short-horizon forecasting for panel data on Spark.

A panel is many entities (attractions) observed over time (15-minute readings),
grouped into sites (parks).  The library cleans landed readings, joins them to
per-site covariates (weather), derives calendar and cross-section ("peer")
features, fits imputation / encoding / scaling state on training rows only,
trains gradient-boosted trees or a small ReLU network, and writes keyed
forecasts.  Every step is a DataFrame transformation, so it runs unchanged
from a laptop to a large cluster.
"""

from queuecast.config import PanelColumns, DEFAULT_COLUMNS

__all__ = ["PanelColumns", "DEFAULT_COLUMNS"]
