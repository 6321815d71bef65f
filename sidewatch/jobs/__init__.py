"""Batch jobs that read and update stored tables. All are safe to rerun."""
