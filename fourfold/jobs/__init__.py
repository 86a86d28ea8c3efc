"""Batch jobs that read input paths and write tables to an output directory."""
