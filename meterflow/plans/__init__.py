"""Jobs over a folder of tables.

Each public function here takes ``(spark, tables)``, where ``tables`` is a
folder holding the data model's tables as Parquet datasets
(``usage_records``, ``bus_messages``, ``consent_entries``,
``hour_profiles``), reads what it needs and returns a DataFrame.  The jobs
are thin: all logic lives in ``meterflow.operators``.
"""
