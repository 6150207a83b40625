"""Readers for landed inputs (the bronze layer).

Every bronze row carries lineage: ``_ingest_ts`` (when its file landed or the
load ran), ``_record_source`` (the source system tag) and ``_source_file``.
"""

from claimspark.sources.tables import read_input

__all__ = ["read_input"]
