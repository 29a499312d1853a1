"""End-to-end jobs. Each reads input paths, writes tables and reports under `output`, and returns its main table."""
