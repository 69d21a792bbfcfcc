"""Scheduled jobs and the tables they maintain."""
