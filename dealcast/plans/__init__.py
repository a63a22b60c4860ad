"""Batch jobs that compose operators, write the results and log a summary."""
