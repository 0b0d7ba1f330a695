"""Query plans: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landed tables as ``<name>.parquet``.  The functions only
declare plans; nothing is collected to the driver.
"""
