"""Batch jobs that change stored tables or write reports."""
