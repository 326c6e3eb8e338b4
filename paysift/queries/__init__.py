"""Built-in queries over a data folder containing the tables in :mod:`paysift.sources.tables`.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take an
``output`` folder, which defaults to a temporary folder that is removed when the application exits.
"""
