"""Readers and writers for the raw formats the analyses consume and produce."""
