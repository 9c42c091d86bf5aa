"""Batch jobs that read their inputs from paths and store their results."""
