"""Batch jobs that read tables and publish results. Each is safe to rerun after an interruption."""
