"""Batch jobs that read from one location and publish their results to another."""
