"""Schemas, readers, writers and the zone layout of the call and history data."""
