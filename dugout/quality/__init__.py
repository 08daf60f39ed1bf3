"""Data quality reports covering raw data, applied repairs and repaired output."""
