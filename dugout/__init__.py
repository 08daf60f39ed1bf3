"""Spark jobs that turn baseball data from a REST API into validated tables."""
