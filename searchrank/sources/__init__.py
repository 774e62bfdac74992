"""Readers and writers for the tables and text formats exchanged between jobs."""
