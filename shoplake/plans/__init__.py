"""The jobs: one function of (spark, base_dir) per report, check, model or ingest."""
