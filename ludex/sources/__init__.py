"""Readers and writers: input tables, record files, the collection, the catalog and databases."""
