"""Batch jobs that maintain stored tables, and jobs that orchestrate other jobs."""
