"""Flat token files: write them, and count the tokens of every document in them.

A flat file holds token ids as little-endian integers, one document after another, each closed by an
end-of-document id. It has no index. To count, every block of a file is searched for that id on its
own; a running maximum over one small row a block then tells each one where the document it starts in began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listingflow.llm.byte_bpe import ByteBpe
from listingflow.llm.textbytes import slices
from listingflow.session import written

END_ID, ID_BYTES = 50256, 2
BLOCK_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID, id_bytes: int = ID_BYTES
) -> None:
    """Write documents as flat files, one for each partition, in the order of the rows.

    The end id's string in a text is ordinary text. A null or empty text has its end id alone.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary, special_in_text=False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = [x.astype(f"<u{id_bytes}").tobytes() for x in bpe.value.encode(part.column("text"))]
                yield pa.record_batch([pa.array(ids, pa.binary())], ["ids"])

    # Spark's text writer puts bytes as they are, with the end id in place of the line end.
    docs.select("text").mapInArrow(encode, "ids binary").select(F.col("ids").cast("string")).write.option(
        "lineSep", end_id.to_bytes(id_bytes, "little").decode("latin-1")
    ).option("encoding", "ISO-8859-1").option("compression", "none").text(path)


def _read(path: str, start: int, size: int) -> bytes:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    files, place = pyarrow.fs.FileSystem.from_uri(path)
    with files.open_input_file(place) as file:
        return file.read_at(size, start)


def count_tokens(
    spark: SparkSession, path: str, end_id: int = END_ID, id_bytes: int = ID_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """path, position (from 0), start and n_tokens of every document in the flat files below a folder.

    The end id isn't counted. Ids after a file's last end id are a document of their own; an empty file
    has none. Files are listed by Spark and read, block by block, through the file system that their
    address names. The ends found are kept as a table of this run, so that no block is read twice.
    """
    block = block_bytes // id_bytes * id_bytes
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    blocks = files.where("length > 0").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = _read(row["path"], row["at"], block)
                ids = np.frombuffer(data, f"<u{id_bytes}", len(data) // id_bytes)
                ends = np.flatnonzero(ids == end_id) + row["at"] // id_bytes
                last = row["at"] + block >= row["length"]
                if last and len(ids) and ids[-1] != end_id:  # closes the last document
                    ends = np.append(ends, row["length"] // id_bytes)
                yield pa.record_batch({
                    "path": [row["path"]], "at": [row["at"]], "n": [len(ends)],
                    "last": pa.array([ends[-1] if len(ends) else None], pa.int64()), "ends": pa.array([ends], pa.list_(pa.int64())),
                })

    found = blocks.select("path", "length", "at").repartition("path", "at").mapInArrow(
        search, "path string, at bigint, n bigint, last bigint, ends array<bigint>"
    ).transform(lambda rows: written(rows, "document_ends")).where("n > 0")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    borders = found.select(
        "path", "at",
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("opened"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    starts = F.transform(F.concat(F.array("opened"), F.expr("slice(ends, 1, size(ends) - 1)")), lambda x: x + 1)
    documents = found.join(borders, ["path", "at"]).select(
        "path", "earlier", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("k", "span")
    ).select("path", (F.col("earlier") + F.col("k")).alias("position"), "span.start", "span.end")
    return documents.select("path", "position", "start", (F.col("end") - F.col("start")).alias("n_tokens"))


def count_tokens_by_document(docs: DataFrame, path: str, end_id: int = END_ID, id_bytes: int = ID_BYTES) -> DataFrame:
    """doc_id and n_tokens of every row of `docs`, counted in the files that `write_token_files` made of it.

    Files are numbered by partition and hold the rows in their order, which is how a count finds its
    doc_id. So `docs` has to be a stored table, read as it was for writing. Repeated rows and rows
    without a doc_id each have their own count.
    """
    row = F.monotonically_increasing_id()
    places = docs.select("doc_id", F.shiftright(row, 33).alias("file"), row.bitwiseAND((1 << 33) - 1).alias("position"))
    counted = count_tokens(docs.sparkSession, path, end_id, id_bytes)
    counted = counted.withColumn("file", F.regexp_extract("path", r"/part-(\d+)", 1).cast("bigint"))
    return places.join(counted, ["file", "position"]).select("doc_id", "n_tokens")
