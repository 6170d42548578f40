"""Parse an extract's year from its file name, since no column contains it."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, substring_index

from quadrangle.schema import Extract


def file_year(extract: Extract, path_col: str = "file_path") -> Column:
    """Return the year parsed from the file name, or null. Directory names are ignored."""
    file_name = substring_index(path_col, "/", -1)
    year_matches = regexp_extract_all(file_name, lit(extract.year_pattern), 1)
    return get(year_matches, 0).cast("int") + extract.year_offset
