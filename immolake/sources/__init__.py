"""Readers and writers: delivered CSV feeds, the layer tables and JDBC databases."""
