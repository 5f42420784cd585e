"""Readers, decoders and writers of the landed tables: states, messages, poll files, regions, GeoParquet."""
