"""Readers and writers: source extracts in, warehouse tables and reports out."""
