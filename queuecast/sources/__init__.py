"""Readers and writers: landed readings, weather, scoring files and submissions."""
