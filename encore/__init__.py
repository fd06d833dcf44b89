"""encore: a Spark-native loader and analytics kit for a music-streaming star schema.

Raw JSON feeds (activity log lines and song metadata files) are staged into
typed tables, merged incrementally into four dimensions and one fact table,
checked, and analysed -- all as DataFrame jobs that scale with the cluster.
"""
