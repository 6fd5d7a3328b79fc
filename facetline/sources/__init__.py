"""Readers for raw tables and landed record pages."""

from facetline.sources.tables import RawTables, read_table
