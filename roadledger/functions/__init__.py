"""Column expressions that use only built-in Spark functions and never raise on malformed strings."""

from pyspark.sql import Column

ColumnOrName = Column | str
