"""Outputs: data files in three formats, the summary file and the run manifest."""
