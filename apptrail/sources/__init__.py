"""Readers: stored tables, raw page and session logs, and the captured message feed."""
