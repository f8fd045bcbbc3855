"""Readers and writers: typed feed tables, stage tables and CSV folders."""
