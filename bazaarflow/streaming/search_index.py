"""A stored search index of products that follows their messages.

The state store holds each product's newest version. A micro-batch writes new
entries only for products whose version changed: postings into folders by a hash
of the term, sorted by term, and one row that names the version in use. Entries
of older versions stay in the files but no longer count. A search reads only the
folders of its terms.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.operators import contracts
from bazaarflow.operators.messages import decode_messages
from bazaarflow.operators.search import build_postings
from bazaarflow.streaming.common import read_committed, start, write_batch
from bazaarflow.streaming.indexing import filtered_item_documents

TERM_FOLDERS = 32
POSTINGS = "product_id string, field string, term string, tf int, dl int"
VERSIONS = "product_id string, record_time timestamp, partition int, offset bigint"
VERSION = ["record_time", "partition", "offset"]


def _folder(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_FOLDERS)).cast("int")


def _versions_in_use(spark: SparkSession, index: str) -> DataFrame:
    """Each product's version and the micro-batch that wrote its entries."""
    log = read_committed(spark, f"{index}/versions", VERSIONS)
    return log.groupBy("product_id").agg(F.max_by(F.struct("batch_id", *VERSION), "batch_id").alias("v")).select("product_id", "v.*")


def index_products(stream: DataFrame, registry: DataFrame, index: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the search index of the filtered-items topic under ``index``."""
    decoded = decode_messages(stream.where(F.col("topic") == "filtered-items"), registry)
    products = filtered_item_documents(decoded, contracts.load_contracts(registry))
    text = F.struct("name", "description", "tags", *VERSION)
    newest = products.groupBy("product_id").agg(F.max_by(text, F.struct(*VERSION)).alias("p"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = _versions_in_use(batch.sparkSession, index).where(F.col("batch_id") < batch_id)
        changed = batch.select("product_id", "p.*").join(held, ["product_id", *VERSION], "left_anti").persist()
        try:
            postings = build_postings(changed.select("product_id", "name", "description", "tags"))
            postings = postings.withColumn("folder", _folder(F.col("term"))).repartition("folder").sortWithinPartitions("folder", "term")
            write_batch(postings, f"{index}/postings", batch_id, ("folder",))
            # Readers see the new entries once this row is there.
            write_batch(changed.select("product_id", *VERSION), f"{index}/versions", batch_id)
        finally:
            changed.unpersist()

    return start(newest, checkpoint, handle, available_now=available_now, output_mode="update")


def read_index(spark: SparkSession, index: str, terms: Iterable[str] | None = None) -> DataFrame:
    """Postings of the products' versions in use, of all terms or only of ``terms``."""
    postings = read_committed(spark, f"{index}/postings", POSTINGS, partition_ddl="folder int")
    if terms is not None:
        wanted = [F.lit(t) for t in terms]
        postings = postings.where(F.col("term").isin(*wanted) & F.col("folder").isin(*[_folder(t) for t in wanted]))
    return (postings.join(_versions_in_use(spark, index).select("product_id", "batch_id"), ["product_id", "batch_id"], "left_semi")
            .select("product_id", "field", "term", "tf", "dl"))
