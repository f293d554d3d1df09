"""Structured Streaming jobs that incrementally update a store's tables.

Each job takes a streaming DataFrame and a store and returns the started query. By default it
processes all available data and stops; pass ``every="1 minute"`` to keep it running. Late data is
always included, so no job uses a watermark.
"""
