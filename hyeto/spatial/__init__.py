"""Spatial jobs that relate places to their neighbours."""
