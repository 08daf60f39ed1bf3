"""Ingest API data into raw tables: plan requests, crawl, extract records and land them."""
