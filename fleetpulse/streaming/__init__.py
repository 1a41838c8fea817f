"""Continuously running jobs with checkpointed state."""
