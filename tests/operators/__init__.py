"""Operator tests using small input tables."""
