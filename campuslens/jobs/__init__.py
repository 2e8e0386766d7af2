"""Scheduled jobs: compose the reports and write their tables."""
