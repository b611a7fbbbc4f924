"""Readers and writers: observation text files, the live feed, daily tables, listings, arrays, reports."""
