"""Readers, validating loaders and writers."""
