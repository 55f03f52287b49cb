"""Readers for stored tables and message topics, and ping wire formats."""
