"""Whole jobs that write outputs: snapshots, loads, exports and the batch run."""
