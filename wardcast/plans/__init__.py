"""Batch jobs that read from input paths, apply operators and publish the results."""
