"""Batch jobs that read from and publish to caller-supplied locations."""
