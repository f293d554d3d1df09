"""Default settings shared across the service."""

from collections.abc import Sequence
from datetime import datetime

Keys = Sequence[str]
"""Key columns that identify a demand series. They must not contain nulls."""

SHOP: Keys = ("shop_id",)
SHOP_DAY: Keys = ("shop_id", "sale_day")
SHOP_CATEGORY: Keys = ("shop_id", "category")

DEFAULT_PRODUCT = "general"
DEFAULT_CATEGORY = "General"

HORIZON_DAYS = 30
BAND_WIDTH = 0.3
IMPROVEMENT_GOAL_PCT = 20

CONTEST_MODELS = ("sarima", "trend", "forest")
"""Candidate models evaluated in a training run, in tie-breaking order."""

AS_OF = datetime(2025, 12, 24)
"""Default as-of timestamp for the named queries, fixed so that results are reproducible."""
