"""Readers and writers for the store, scratch tables, CSV deliveries and relational databases."""
