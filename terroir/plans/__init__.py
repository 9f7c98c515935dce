"""End-to-end jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the Parquet tables
``soil_readings``, ``sensor_messages``, ``weather_responses`` and
``lookup_requests``, and returns its result as a DataFrame. Jobs that store
tables write them under the shared folder named by ``spark.checkpoint.dir``.
"""
