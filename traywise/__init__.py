"""traywise: bread demand and inventory planning for many stores, on Spark.

The package turns decoded spreadsheet cells into daily sales, shift sales and
weekly usage tables, reconciles tray plans with reported usage, prices waste,
compares tray-sizing policies and trains a pooled gradient-boosted daily
demand model. Every step is a DataFrame-to-DataFrame function; the job
functions in :mod:`traywise.jobs` read a folder of Parquet tables and return
the result of one job.
"""

__version__ = "0.1.0"

BREAD_ITEM = "French Bread 32 ct"
"""The inventory item the reports are read for by default."""
