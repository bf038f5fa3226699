"""End-to-end jobs: read the collected tables, run operators, write results."""
