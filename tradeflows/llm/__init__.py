"""Jobs that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame.  Document tables have
``doc_id`` and ``text``; further columns are ignored, whatever their names.
"""
