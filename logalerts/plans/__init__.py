"""Batch jobs and reports that read the pipeline's tables from a folder."""
