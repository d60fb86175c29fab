"""Batch jobs that read one storage layer and write the next."""
