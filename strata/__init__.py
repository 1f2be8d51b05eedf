"""strata: XML-to-table ingestion on Spark.

Landing tables hold one XML file per row. The jobs check and parse each file
with Spark's built-in XML support, turn records into rows, extract and cast
fields by path, unnest arrays and objects, and write raw, flat and stage
layer tables, plus reports, merges and streaming ingest built on them.
"""
