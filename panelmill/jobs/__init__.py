"""Batch jobs that write to the warehouse. Each job publishes atomically and is safe to rerun."""
