"""Shift-level production reporting for bottling lines, built on PySpark."""

from shiftledger.sources.plant_tables import PlantTables
from shiftledger.sources.selection import Selection

__all__ = ["PlantTables", "Selection"]
