"""Jobs that populate a lake: setup, ingestion, full refreshes and the nightly pipeline."""
