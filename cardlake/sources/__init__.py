"""Readers and writers for the catalog's storage layers and external systems."""
