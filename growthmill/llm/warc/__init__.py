"""Read and write web archives in the WARC format (ISO 28500).

``source`` is a Spark data source for reading archives, ``pages`` archives a table of pages, and ``records`` implements
the record format. Tasks open files through PyArrow, so a location can be a local path or any URI that it supports.
"""
