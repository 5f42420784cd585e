"""DataFrame operators: last write wins, region preparation, spatial join, transitions, traffic, snapshots, viewer."""
