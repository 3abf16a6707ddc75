"""Readers and writers: CSV uploads, JSON documents, collections, keyed tables, saved splits and reports."""
