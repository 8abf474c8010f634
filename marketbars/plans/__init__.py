"""End-to-end jobs: read the tables of a folder, run the analytics, write the
results. Each module has a command-line entry point (``python -m ...``)."""
