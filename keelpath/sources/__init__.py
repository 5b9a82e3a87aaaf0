"""Readers and writers of report files, fix tables and the live feed."""
