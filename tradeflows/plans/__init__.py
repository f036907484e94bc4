"""Jobs: the batch run and the named jobs over a folder of tables."""
