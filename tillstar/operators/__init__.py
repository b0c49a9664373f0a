"""Warehouse operators: dimensions, facts, KPIs, marts, cubes and checks."""
