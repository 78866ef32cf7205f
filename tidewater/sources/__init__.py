"""Readers and writers for the formats the workloads arrive in."""
