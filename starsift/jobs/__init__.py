"""Batch jobs that write to caller-specified paths and track their runs."""
