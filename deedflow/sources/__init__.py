"""Schemas, readers, writers and working folders."""
