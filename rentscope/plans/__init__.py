"""Jobs composed from the operators: ingest, load, staging, marts, tests, audits, questions, models."""
