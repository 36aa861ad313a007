"""A keyed table stored as a list of immutable Parquet directories, called parts.

An upsert appends a part. For each key the row in the latest part wins; a row with ``deleted`` set to true is a
tombstone that removes the key. Large parts are hash-partitioned into buckets on the leading key column. The bucket
count scales with the part's size, so the cost of a key lookup is independent of table size.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from haunts.operators.ranking import top_k
from haunts.operators.skew import key_join
from haunts.session import BUCKET_BYTES, in_memory_partition_count
from haunts.sources.files import HadoopFileSystem

# The name of a bucketed part ends with this marker followed by the bucket count.
_BUCKETS_MARKER = ".buckets-"

# Approximate size in bytes of a row with two ids and a count in a sorted part.
PAIR_BYTES = 4


def bucket_count_for_size(spark: SparkSession, size_bytes: float) -> int:
    """Return the number of buckets for a part of the given size."""
    return 2 ** math.ceil(math.log2(max(1, size_bytes / BUCKET_BYTES.read(spark))))


def bucket_count(part: str) -> int:
    """Parse the bucket count from a part's path.

    The count is always a power of two, so a key's bucket id also determines its bucket for any smaller count.
    """
    count = part.rpartition(_BUCKETS_MARKER)[2]
    return int(count) if count.isdigit() else 1


@dataclass(frozen=True)
class Table:
    """A table's name and layout. A table with no key is an append-only log; one with only key columns is a set.

    ``order`` is the sort order within the files; ``descending`` lists which of those columns sort descending.
    ``bucket_by`` lists the key columns that every lookup provides, and defaults to the first key column.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    descending: Sequence[str] = ()
    split_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.fieldNames()

    @property
    def is_set(self) -> bool:
        return list(self.key) == self.columns

    def renamed(self, renames: Mapping[str, str]) -> "Table":
        """Return a copy of this table definition with the given columns renamed."""
        schema = ", ".join(
            f"{renames.get(col.name, col.name)} {col.dataType.simpleString()}"
            for col in self.fields
        )
        layout_attrs = ("key", "order", "descending", "split_by", "bucket_by")
        layout = {
            attr: tuple(renames.get(name, name) for name in getattr(self, attr))
            for attr in layout_attrs
        }
        return replace(self, schema=schema, **layout)

    def bucket(self, num_buckets: int) -> Column:
        keys = [
            F.col(name).cast(self.fields[name].dataType)
            for name in self.bucket_by or self.key[:1]
        ]
        return pmod(xxhash64(*keys), lit(num_buckets)).alias("bucket")

    def scan(
        self, spark: SparkSession, part: str, bucket_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a part, including its ``deleted`` flag. With ``bucket_ids``, other buckets are not read or listed."""
        paths = [part]
        if bucket_ids is not None and (count := bucket_count(part)) > 1:
            bucket_paths = (
                f"{part}/bucket={bucket}"
                for bucket in sorted({bucket % count for bucket in bucket_ids})
            )
            paths = list(filter(HadoopFileSystem(spark, part).exists, bucket_paths))
        df = spark.read.schema(f"{self.schema}, deleted boolean").parquet(*paths)
        return df.select(*self.columns, "deleted")

    def no_rows(self, spark: SparkSession) -> DataFrame:
        nulls = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.fields
        ]
        return spark.range(0).selectExpr(*nulls).limit(0)

    def write(
        self,
        df: DataFrame,
        part: str,
        shuffle: bool = True,
        extra_columns: Sequence[str] = (),
        num_buckets: int = 1,
    ) -> str:
        """Write a new part and return its path, which is prefixed with ``part``.

        With ``shuffle``, range partitioning sorts rows across files and spreads a hot user or venue over adjacent
        files. Otherwise rows are sorted within their existing partitions, unless their size requires bucketing.
        If ``num_buckets`` is above 1, buckets are written directly, skipping the staging write that measures size.
        """
        spark = df.sparkSession
        fs = HadoopFileSystem(df.sparkSession, part)
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self.fields
        ]
        df = df.select(*typed_columns, *extra_columns, *{"deleted"} & set(df.columns))
        order = [
            desc(name) if name in self.descending else asc(name) for name in self.order
        ]
        if num_buckets > 1:
            return self._write_buckets(df, part, num_buckets, order)
        if order:
            df = (
                df.repartitionByRange(*order) if shuffle else df
            ).sortWithinPartitions(*order)
        with ExitStack() as cleanup:
            staging_path = f"{fs.make_temporary_folder(part.rpartition('/')[0], '_draft', cleanup)}/rows"
            df.write.parquet(staging_path, partitionBy=list(self.split_by))
            num_buckets = bucket_count_for_size(spark, fs.size(staging_path))
            if num_buckets == 1 or not self.key:
                fs.move(staging_path, part)
                return part
            return self._write_buckets(
                spark.read.schema(df.schema).parquet(staging_path),
                part,
                num_buckets,
                order,
            )

    def _write_buckets(
        self, df: DataFrame, part: str, num_buckets: int, order: Sequence[Column]
    ) -> str:
        spark = df.sparkSession
        order = ["bucket", *(order or self.key)]
        num_partitions = in_memory_partition_count(
            spark, num_buckets * BUCKET_BYTES.read(spark) / PAIR_BYTES
        )
        bucketed = (
            df.select("*", self.bucket(num_buckets))
            .repartitionByRange(num_partitions, *order)
            .sortWithinPartitions(*order)
        )
        part = f"{part}{_BUCKETS_MARKER}{num_buckets}"
        bucketed.write.parquet(part, partitionBy="bucket", compression="zstd")
        return part

    def current_rows(self, scans: Sequence[DataFrame]) -> DataFrame:
        """Merge one scan per part into the current rows. The first part holds most of the data and is only filtered."""
        df, *deltas = scans
        if deltas and self.key:
            df = key_join(
                df,
                reduce(DataFrame.union, deltas).select(*self.key),
                self.key,
                "left_anti",
            )
        if deltas:
            df = df.unionByName(self.last_rows(deltas))
        return df.filter("deleted IS NOT TRUE").select(*self.columns)

    def last_rows(self, scans: Sequence[DataFrame]) -> DataFrame:
        """Union the scans of several parts. For a keyed table, keep the latest row per key, including tombstones."""
        if len(scans) == 1 or not self.key:
            return reduce(DataFrame.union, scans)
        versioned = reduce(
            DataFrame.union,
            (df.withColumn("_part", lit(i)) for i, df in enumerate(scans)),
        )
        return top_k(versioned, self.key, [desc("_part")], 1, "_age").drop(
            "_part", "_age"
        )
