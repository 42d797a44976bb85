"""Readers and writers for typed tables, event and panel CSV, JSON Lines, and incrementally updated tables."""
