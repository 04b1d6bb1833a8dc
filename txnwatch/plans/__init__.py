"""End-to-end jobs over the transaction tables.

Each job takes a session and the folder holding the tables (``<folder>/<name>.parquet``)
and returns its result as a DataFrame.  Jobs that write (stores, archives,
models, checkpoints) do so in fresh folders under the session's work root.
"""
