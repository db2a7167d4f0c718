"""Readers and writers for CSV folders, landing tables, config, scratch space and the warehouse."""
