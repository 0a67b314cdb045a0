"""Runnable jobs: each reads the raw tables of a data root and returns one published table."""
