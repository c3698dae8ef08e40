"""End-to-end jobs over a folder of stored tables.

Each job takes a session and the folder holding the input tables (Parquet files
named after the tables) and returns the result as a DataFrame.  Jobs that
write files put them in a fresh folder under the session's shared checkpoint
folder (see :mod:`spograph.session`).
"""
