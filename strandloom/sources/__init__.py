"""Readers for study tables and the text formats produced by sequencers and external tools."""
