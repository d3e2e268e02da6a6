"""Readers and writers: corpus tables, count files, skip patterns, model cells."""
