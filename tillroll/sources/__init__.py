"""Readers and writers: export lines, staged tables, report files."""
