"""Batch jobs that compose operators into pipelines from inputs to stored results. Every job is safe to rerun."""
