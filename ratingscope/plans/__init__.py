"""End-to-end jobs: ingest, intake, recommend and evaluate, and the runnable jobs over a folder of tables."""
