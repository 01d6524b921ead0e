"""Order-entry source tables: declared schemas, validated per-extract reads, validation report."""

from starload.sources.extracts import Sources, validation_report

__all__ = ["Sources", "validation_report"]
