"""End-to-end jobs: ingest, the report job, and table-folder entry points for every report."""
