"""Batch jobs that write and maintain stored tables."""
