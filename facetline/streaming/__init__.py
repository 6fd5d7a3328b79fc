"""Structured Streaming jobs: landed files consumed as streams and merged into tables."""
