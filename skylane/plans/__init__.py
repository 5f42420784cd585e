"""Assembled jobs and queries of (spark, data_dir): the traffic chain, batch queries, saved outputs, streams."""
