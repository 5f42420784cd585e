"""skylane: moving objects against polygon regions on Spark.

Position reports are de-duplicated into a state table, labelled with the
regions that contain them, turned into region transitions and visits, and
summarised as traffic per region, in batch jobs and Structured Streaming.
"""
