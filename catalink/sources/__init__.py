"""Readers for the landed tables the catalogue's ingestion writes."""

from catalink.sources.landed import LANDED_SCHEMAS, read_landed, stage_rank_table

__all__ = ["LANDED_SCHEMAS", "read_landed", "stage_rank_table"]
