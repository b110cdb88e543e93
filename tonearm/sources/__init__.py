"""Readers and writers for tables, deliveries, uploads, archives, topics and databases."""
