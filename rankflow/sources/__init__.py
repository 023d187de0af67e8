"""Readers for source tables and raw input files, each with an explicit schema."""
