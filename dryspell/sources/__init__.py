"""Readers of the input tables and writers of the stores and outboxes."""
