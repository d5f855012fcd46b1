"""Readers with declared schemas: table exports, document collections, XML and JSON documents."""

from quarry.sources.tables import read_collection, read_iot_readings, read_table, table_path

__all__ = ["read_collection", "read_iot_readings", "read_table", "table_path"]
