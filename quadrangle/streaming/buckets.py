"""Hash partitioning for keyed streaming tables, so a micro-batch accesses only affected buckets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quadrangle.sources.store import Table

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning on ``key`` into ``count`` buckets. The count is fixed at table creation."""

    key: str
    count: int

    @property
    def column(self) -> str:
        """The bucket column name.

        It includes the count, so a restart with a different count fails instead of reading the
        wrong buckets.
        """
        return f"bucket_of_{self.count}"

    def table_like(self, df: DataFrame) -> Table:
        """Return an empty table with the schema of ``df``, partitioned by an added bucket column."""
        return Table.like(df.withColumn(self.column, self._bucket()), self.column)

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the bucket column and rebalance on it to limit the number of files per bucket."""
        return df.withColumn(self.column, self._bucket()).hint("rebalance", self.column)

    def touched_by(self, df: DataFrame) -> Column:
        """Return a partition-pruning predicate that matches the buckets present in ``df``."""
        bucket_rows = df.select(self._bucket()).distinct().collect()
        return col(self.column).isin([bucket for (bucket,) in bucket_rows])

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.count)).cast("int")
