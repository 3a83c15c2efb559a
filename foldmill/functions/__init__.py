"""Shared utilities: SQL fragments, column functions, Arrow conversions and job helpers."""
