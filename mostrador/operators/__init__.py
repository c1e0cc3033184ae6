"""Lazy DataFrame operators keyed by store."""
