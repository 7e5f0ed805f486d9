"""Readers and writers: landing files, catalog tables and archives."""
