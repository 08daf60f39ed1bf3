"""Jobs that curate and publish raw tables, individually or as a full pipeline."""
