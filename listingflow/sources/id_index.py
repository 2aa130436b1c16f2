"""An index of the ids in a growing history table, for small batches that ask which adverts are stored.

The ids lie in hash buckets beside a Bloom filter. A batch tests its ids against the filter and then reads only
the buckets that may hold one of them, plus the ids of the few files added since the index was built.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.sources.versions import create_once, file_names, read_once

IDS_PER_WORD = 4   # 64 bits of the filter serve four ids on average,
BITS_PER_ID = 4    # each of which sets up to four: some 2 % of unknown ids pass


def _mask(record_id: Column) -> Column:
    """The bits that an id sets in its word of the filter."""
    digits = F.xxhash64(record_id, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_ID):
        place = F.shiftright(digits, 6 * i).bitwiseAND(F.lit(63).cast("long")).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


@dataclass
class IdIndex:
    """Index under ``root`` of the ``record_id`` values of the Parquet table at ``history``.

    It remembers which files of the table it covers. Files added later are read directly, until there are more
    than ``new_files`` or a covered one is gone; then the index is built anew. So it never has to be told of
    an append, and a run that stops at any point leaves it right.
    """

    spark: SparkSession
    history: str
    root: str
    ids_per_bucket: int = 1_000_000
    new_files: int = 1000

    def _ids(self, files: set[str] | None = None) -> DataFrame:
        if files is not None and not files:
            return self.spark.createDataFrame([], "record_id string")
        ids = self.spark.read.schema("record_id string").parquet(*(sorted(files) if files else [self.history]))
        return ids.where(F.col("record_id").isNotNull())

    def _files(self) -> set[str]:
        return {unquote(f) for f in self.spark.read.schema("record_id string").parquet(self.history).inputFiles()}

    def _current(self) -> dict | None:
        for name in reversed(file_names(self.spark, f"{self.root}/versions")):
            content = read_once(self.spark, f"{self.root}/versions/{name}")
            if content is not None:
                return content
        return None

    def build(self) -> dict:
        """Index all files that the history holds now; readers of the version before aren't disturbed."""
        files = self._files()
        count = self._ids(files).agg(F.approx_count_distinct("record_id")).first()[0]
        content = {
            "folder": uuid.uuid4().hex, "files": sorted(files),
            "words": count // IDS_PER_WORD + 1, "buckets": count // self.ids_per_bucket + 1,
        }
        place = f"{self.root}/{content['folder']}"
        placed = self._ids(files).distinct().withColumn("_word", self._word(content))
        placed = placed.withColumn("_bucket", F.col("_word") % content["buckets"])
        placed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(f"{place}/ids")
        stored = self.spark.read.schema("record_id string, _word long, _bucket long").parquet(f"{place}/ids")
        stored.groupBy("_word").agg(F.bit_or(_mask(F.col("record_id"))).alias("_bits")).write.parquet(f"{place}/filter")
        last = int((file_names(self.spark, f"{self.root}/versions") or ["0"])[-1])
        create_once(self.spark, f"{self.root}/versions/{last + 1:09d}", content)
        return content

    def _word(self, content: dict) -> Column:
        return F.pmod(F.xxhash64("record_id"), F.lit(content["words"]).cast("long"))

    def likely(self, wanted: DataFrame) -> DataFrame:
        """Stored ``record_id`` values, without nulls: all that equal one of ``wanted``, and others from the same buckets.

        Joining ``wanted`` with them gives what joining it with the whole history gives.
        """
        content, files = self._current(), self._files()
        covered = set(content["files"]) if content else set()
        if content is None or covered - files or len(files - covered) > self.new_files:
            content = self.build()
            covered = set(content["files"])
        place = f"{self.root}/{content['folder']}"
        asked = wanted.select("record_id").where(F.col("record_id").isNotNull()).distinct()
        asked = asked.select(self._word(content).alias("_word"), _mask(F.col("record_id")).alias("_mask"))
        bits = self.spark.read.schema("_word long, _bits long").parquet(f"{place}/filter")
        hits = asked.join(bits, "_word").where(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"))
        # One number per bucket at most.
        buckets = [r[0] for r in hits.select(F.col("_word") % content["buckets"]).distinct().collect()]
        stored = self.spark.read.schema("record_id string, _bucket long").parquet(f"{place}/ids")
        return stored.where(F.col("_bucket").isin(buckets)).select("record_id").unionByName(self._ids(files - covered))
