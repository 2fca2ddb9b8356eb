"""Input schemas, table loading and the storage locations jobs write to."""

from shelfwise.sources.tables import Tables, report

__all__ = ["Tables", "report"]
