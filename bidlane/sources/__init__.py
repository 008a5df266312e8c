"""Readers for the broker's tables and CSV exports, and storage for job results."""
