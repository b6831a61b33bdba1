"""Warehouse jobs: registry and rental staging, stars, reports, learned fills, reference SQL."""
