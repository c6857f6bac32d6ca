"""Curate warehouse tables for analysis: fill defaults, convert to USD, translate and filter."""
