"""Scheduled jobs for event feeds, dimensions, gold marts and the end-to-end pipeline."""
