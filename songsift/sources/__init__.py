"""Scans, sinks and model persistence."""
