"""Readers and writers: raw table scans, text scans, staging and SQL over views."""
