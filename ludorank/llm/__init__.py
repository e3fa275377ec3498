"""Text-corpus preparation: the operations a training-data pipeline applies to documents and pages.

Each module holds one operation with a general interface (texts, spans,
archives or files in and out) and, at its end, a ``..._job(spark, data_dir)``
function that applies it to a whole table with production parameters.
"""
