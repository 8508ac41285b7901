"""Batch jobs that read sources, apply transformations, write the results and report run metrics."""
