"""Readers, writers and the layout of job data on shared storage."""
