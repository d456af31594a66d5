"""Structured Streaming jobs that incrementally update tables from order, inventory and cash data."""
