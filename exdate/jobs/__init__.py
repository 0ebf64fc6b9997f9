"""Batch jobs that apply operators to stored tables and folders. Safe to interrupt and rerun."""
