"""Column expressions: planar geometry, the Albers equal-area projection, epoch time and text helpers."""
