"""lakemart: a lake-to-warehouse ETL library on PySpark.

It turns an OLTP sales snapshot and a landing area of raw files (sensor CSVs,
social posts, financial reports) into staged tables and a star-schema
warehouse, and answers the reporting questions asked of that warehouse.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so the whole job is one lazy Catalyst plan per output table.
"""

__version__ = "0.1.0"
