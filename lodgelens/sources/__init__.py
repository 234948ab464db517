"""Readers and writers for rental exports."""
