"""Readers and writers for tables, JSON Lines, models and shared storage."""
