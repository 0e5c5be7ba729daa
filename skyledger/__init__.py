"""Airline operations data on Spark: bulk changes, reports, audits and reconciliation."""

from skyledger.sources.database import Database
from skyledger.sources.store import Store
from skyledger.sources.tables import Table

__all__ = ["Database", "Store", "Table"]
