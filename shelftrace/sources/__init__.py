"""Readers for the warehouse tables, the storage rules and the raw export files."""
