"""Named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``archive``    windowed means, partials and hourly reports over the sample log
``late_data``  grace and refire contracts and watermarks over the sample log
``records``    validation and decoding of raw topic records
``results``    decoding and upsert of the published window-means topic
``streams``    Structured Streaming jobs over the topic records
"""
