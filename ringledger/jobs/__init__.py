"""Batch jobs that read sources and update stored tables."""
