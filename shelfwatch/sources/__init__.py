"""Readers for the warehouse tables and feeds, and the sinks jobs write to."""
