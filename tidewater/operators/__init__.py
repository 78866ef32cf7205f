"""Relational building blocks shared by the workloads."""
