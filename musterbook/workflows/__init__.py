"""Batch jobs that modify a workspace. Each is safe to interrupt and rerun."""
