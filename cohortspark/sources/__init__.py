"""Readers for hospital exports and writers for results."""
