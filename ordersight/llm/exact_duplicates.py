"""Exact duplicates among documents that keep arriving, found by a stream with lasting state.

One stream signs every document once: digest of its text, ``doc_id`` and where the text lies
(file and row). A second stream folds the signatures into state keyed by digest. The state keeps
the document that stays, the place of its text, and the size of the group; it lies on disk
(RocksDB), has no watermark and so never expires. Both streams go on from their checkpoints
when new files have arrived or an executor or the whole job was lost.

A digest seen twice is only a hit. The whole texts of all hits are read again and compared, and
different texts that share a digest are told apart. Everything runs in Spark's own operators.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.saved import saved

#: A group's documents are spread over this many slots, so that a large group is no hot join key.
SLOTS = 60
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Without this, every partition of the state takes 4 MB of disk ahead, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SIGNATURE = "doc_id {id}, digest string, file string, row long, slot int"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Settings that a stream takes over when it starts; the session's own come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _placed(docs: DataFrame) -> DataFrame:
    """Identifier, whole text (null counts as empty), and the file and row that hold them."""
    place = docs.metadataColumn("_metadata")
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       place["file_path"].alias("file"), place["row_index"].alias("row"))


def _signatures(spark: SparkSession, folder: str, id_type: str) -> tuple[str, str]:
    return os.path.join(folder, "signatures"), SIGNATURE.format(id=id_type)


def remember(arrivals: DataFrame, folder: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Take in all documents that have arrived since the last call with the same ``folder``.

    ``arrivals`` is a stream of Parquet files with ``doc_id`` and ``text``; other columns are ignored.
    """
    spark = arrivals.sparkSession
    path, schema = _signatures(spark, folder, arrivals.schema["doc_id"].dataType.simpleString())
    # The slot comes from the place, so copies that also share their identifier are spread, too.
    signed = _placed(arrivals).select("doc_id", digest(F.col("text")).alias("digest"), "file", "row",
                                      F.pmod(F.xxhash64("file", "row"), F.lit(SLOTS)).cast("int").alias("slot"))
    signed.writeStream.format("parquet").option("path", path) \
        .option("checkpointLocation", os.path.join(folder, "signing")).trigger(availableNow=True).start().awaitTermination()
    groups = spark.readStream.schema(schema).parquet(path).groupBy("digest").agg(
        F.max(F.struct("doc_id", "file", "row")), F.count(F.lit(1)), F.bit_or(F.expr("shiftleft(1L, slot)")))
    with _disk_backed_state(spark):
        groups.writeStream.format("noop").outputMode("update") \
            .option("checkpointLocation", os.path.join(folder, "groups")).trigger(availableNow=True).start().awaitTermination()


def _different_texts(docs: DataFrame, hits: DataFrame) -> DataFrame | None:
    """Place, keeper and size of each hit whose digest stands for several texts; None if there is none.

    Copies are combined before the shuffle, so a large group costs each task one text.
    """
    def read_again() -> DataFrame:
        return _placed(docs).join(hits, ["file", "row"])

    texts = read_again().groupBy("digest", "text").agg(F.max(F.struct("doc_id", "file", "row")).alias("keeper"),
                                                       F.count(F.lit(1)).alias("size"))
    sizes = saved(texts.select("digest", "keeper", "size"), "compared_texts")
    shared = sizes.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("digest")
    if shared.isEmpty():
        return None
    return read_again().join(shared, "digest", "left_semi").join(texts, ["digest", "text"]) \
        .select("file", "row", F.col("keeper").alias("own_keeper"), F.col("size").alias("own_size"))


def duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """Every remembered document with the one of its group that stays: that with the largest ``doc_id``.

    ``docs`` are the files that ``remember`` has read, as a table. Texts are equal if all bytes
    are; null counts as empty, so null and empty texts form one group. Of rows with the same
    ``doc_id`` and text exactly one is kept. A null ``doc_id`` stays only if its group has no
    other. An empty table gives no rows. ``text_digest`` is the digest that ``remember`` was given.
    """
    spark = docs.sparkSession
    path, schema = _signatures(spark, folder, docs.schema["doc_id"].dataType.simpleString())
    state = spark.read.format("statestore").load(os.path.join(folder, "groups"))
    keeper, size, slots = (F.col("value").getField(name) for name in ("max", "count", "bit_or"))
    used = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.getbit(slots, i) == 1)
    groups = state.select(F.col("key.digest").alias("digest"), keeper.alias("keeper"), size.alias("size"),
                          F.explode(used).alias("slot"))
    members = saved(spark.read.schema(schema).parquet(path).join(groups, ["digest", "slot"]), "group_members")
    different = _different_texts(docs, members.filter("size > 1").select("file", "row", "digest"))
    if different is not None:
        members = members.join(different, ["file", "row"], "left") \
            .withColumns({"keeper": F.coalesce("own_keeper", "keeper"), "size": F.coalesce("own_size", "size")})
    here = (F.col("keeper.file") == F.col("file")) & (F.col("keeper.row") == F.col("row"))
    return members.select("doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                          here.alias("kept"), F.col("digest").alias("text_digest"))
