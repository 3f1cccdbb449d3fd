"""Batch jobs that load the lake and keep its tables up to date."""
