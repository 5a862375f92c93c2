"""Complete jobs over a folder of tables, each ``(spark, root) -> DataFrame``.

``root`` holds one table per layer (``sensor_messages``, ``bronze_readings``,
``silver_readings``, ``gold_alerts``, ``incidents``).  Jobs that write (streams,
repairs, exports) write under a fresh work folder in the session's shared
checkpoint folder and return what they wrote, read back.
"""
