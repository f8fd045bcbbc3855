"""End-to-end stage jobs: ingest, prepare, train and evaluate, export, report."""
