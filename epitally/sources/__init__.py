"""Readers that parse raw records, API responses and landing files into typed rows."""
