"""Daily product rankings by display position, sales and preference, and their pairwise distances."""

from rankflow.days import ALL_DAYS, Days
from rankflow.runtime import build_session
from rankflow.sources.tables import Sources
from rankflow.storage.warehouse import Warehouse

__all__ = ["ALL_DAYS", "Days", "Sources", "Warehouse", "build_session"]
