"""Scheduled jobs that read sources, apply operators and write warehouse tables."""
