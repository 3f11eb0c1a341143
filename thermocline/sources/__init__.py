"""Input tables and the cleaning jobs that turn them into typed series."""

from thermocline.sources.tables import SCHEMAS, Tables

__all__ = ["SCHEMAS", "Tables"]
