"""Readers for stored tables, raw order exports, landed pages and sheets."""
