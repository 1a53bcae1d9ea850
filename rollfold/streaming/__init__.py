"""Structured Streaming front ends: continuous rollups, quarantine screening and restating streams."""
