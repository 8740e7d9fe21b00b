"""Readers, landing jobs and writers for the feed tables."""
