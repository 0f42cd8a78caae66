"""Scheduled batch jobs. Each writes tables and is safe to rerun."""
