"""Runnable jobs over a folder of mart tables: reports, checks and the daily chain."""
