"""Spark ML training and scoring jobs for the feature tables and notes.

Each job takes a Spark session and ``data_dir``. Models and reports are written under ``out_dir``.
"""
