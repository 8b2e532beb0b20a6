"""Exact analytics, written as DataFrame transformations so they run on both stored tables and raw feeds."""
