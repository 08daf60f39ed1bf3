"""Incremental updates and change tracking for the team history."""
