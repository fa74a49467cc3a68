"""Batch jobs that update stored tables or publish exports. Each is safe to rerun after an interruption."""
