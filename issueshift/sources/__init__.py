"""Readers and writers for tracker databases stored as one table per folder entry."""
