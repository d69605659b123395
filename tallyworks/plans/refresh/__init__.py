"""Scheduled pipelines that orchestrate steps from the other plans."""
