"""Readers for the issuer's inputs: database tables, text files, Parquet tables and the message topic."""
