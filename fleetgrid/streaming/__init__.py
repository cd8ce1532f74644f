"""Structured Streaming jobs over the position topic.

Offline, the topic is a folder of Parquet files with the ``feed_messages``
columns; with a Kafka connector on the classpath the same plans read
``readStream.format("kafka")`` (value cast to text, offsets as topic order).
Every job keeps its progress and state in its own checkpoint folder, so a
restart resumes where it stopped.
"""
