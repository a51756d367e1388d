"""Readers for landed price data, and the stored tables that load jobs write to."""
