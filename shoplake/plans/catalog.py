"""Jobs over the product catalog, the category tree, documents and embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udtf

from shoplake.functions.cleaning import code_points, fold_text, line_value
from shoplake.operators.knn import cosine_top_k
from shoplake.plans.common import booked_purchases, distinct_lines, with_usd_quote
from shoplake.sources.tables import Tables

# Brands the catalog filter keeps (exact, case-sensitive).
FILTER_BRANDS = ("Norvik", "Alvara", "Tessel")

CATALOG_FILTER_SQL = """
SELECT product_id, sku, title, brand, list_price FROM products
WHERE list_price BETWEEN 10.00 AND 100.00 AND brand IN ('Norvik', 'Alvara', 'Tessel')
  AND lower(title) LIKE '%lamp%'
"""


def catalog_filter(products: DataFrame, low: str = "10.00", high: str = "100.00",
                   brands: tuple[str, ...] = FILTER_BRANDS, title_word: str = "lamp") -> DataFrame:
    """Products in a price range, of listed brands, whose title holds a word in any case.

    Range and list predicates on stored columns reach the Parquet scan as
    pushed filters; a null brand fails the list test and drops the row.
    """
    price = F.col("list_price")
    return (products
            .filter(price.between(F.lit(low).cast("decimal(12,2)"), F.lit(high).cast("decimal(12,2)")))
            .filter(F.col("brand").isin(*brands))
            .filter(F.lower("title").contains(title_word.lower()))
            .select("product_id", "sku", "title", "brand", "list_price"))


def filter_predicates(spark: SparkSession, base: str) -> DataFrame:
    return catalog_filter(Tables(spark, base).products)


def title_features(products: DataFrame) -> DataFrame:
    """Normalized titles with their lengths and simple text flags."""
    p = products.select("product_id", "title", "brand").withColumn("title_norm", fold_text("title"))
    words = F.when(F.col("title_norm") == "", F.lit(0)).otherwise(F.size(F.split("title_norm", " ")))
    brand = F.lower("brand")
    return p.select(
        "product_id", "title_norm", code_points("title").alias("title_chars"),
        words.cast("int").alias("word_count"),
        F.col("title").rlike("[0-9]").alias("has_digit"),
        F.when(brand.isNull(), F.lit(False)).otherwise(F.col("title_norm").contains(brand))
        .alias("brand_in_title"))


def fn_string(spark: SparkSession, base: str) -> DataFrame:
    return title_features(Tables(spark, base).products)


DISTINCT_TEXTS_SQL = """
SELECT lower(sha256(text)) AS text_sha256, min(doc_id) AS first_doc_id, count(*) AS copies
FROM documents GROUP BY text
"""


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row per distinct text (null included) with its lowest doc id and copy count.

    Rows are grouped by the text's SHA-256, so the shuffle moves 32-byte
    digests instead of whole documents.
    """
    d = documents.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return d.groupBy("text_sha256").agg(F.min("doc_id").alias("first_doc_id"),
                                        F.count(F.lit(1)).alias("copies"))


def set_dedup(spark: SparkSession, base: str) -> DataFrame:
    return distinct_texts(Tables(spark, base).documents)


def _paragraphs(text: str):
    """Split text into paragraphs: maximal runs of non-blank lines, trimmed."""
    run: list[str] = []
    for line in text.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip():
            run.append(line)
        elif run:
            yield "\n".join(run).strip()
            run = []
    if run:
        yield "\n".join(run).strip()


@arrow_udtf(returnType="doc_id: bigint, chunk_no: int, chunk: string, n_chars: int")
class SplitParagraphs:
    """A one-to-many function over batches of (id, text): each text yields one row per paragraph."""

    def eval(self, documents: pa.RecordBatch) -> Iterator[pa.Table]:
        ids, texts = documents.columns
        rows = [(doc_id, number, chunk, len(chunk)) for doc_id, text in zip(ids.to_pylist(), texts) if text.is_valid
                for number, chunk in enumerate(_paragraphs(text.as_py()))]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.table([pa.array(column, kind) for column, kind in zip(
            columns, (pa.int64(), pa.int32(), pa.string(), pa.int32()))], ["doc_id", "chunk_no", "chunk", "n_chars"])


def paragraphs(documents: DataFrame, splitter=SplitParagraphs) -> DataFrame:
    """Each document's paragraphs, numbered in text order, via a table function called once per batch."""
    return splitter(documents.select("doc_id", "text").asTable())


def udf_table(spark: SparkSession, base: str) -> DataFrame:
    return paragraphs(Tables(spark, base).documents)


VECTOR_STATS_SQL = """
WITH v AS (SELECT vec_id, embedding AS e,
                  list_filter(embedding, lambda x: x IS NOT NULL) AS f FROM embeddings),
s AS (SELECT vec_id, e, f,
             CASE WHEN len(f) > 0 THEN sqrt(list_sum(list_transform(f, lambda x: x::DOUBLE * x::DOUBLE))) END AS l2
      FROM v)
SELECT vec_id, CAST(len(e) AS INTEGER) AS dims, l2 AS l2_norm,
       CASE WHEN len(f) > 0 THEN list_sum(list_transform(f, lambda x: x::DOUBLE)) END AS elem_sum,
       CASE WHEN len(f) > 0 THEN CAST(list_position(e, list_max(f)) - 1 AS INTEGER) END AS argmax,
       CASE WHEN e[1] IS NOT NULL AND l2 > 0 THEN e[1]::DOUBLE / l2 END AS scaled_first
FROM s
"""


def vector_stats(embeddings: DataFrame) -> DataFrame:
    """Per-vector length, norm, sum, position of the largest element and scaled first element."""
    e = F.col("embedding")
    present = F.filter(e, lambda x: x.isNotNull())
    has = F.size(present) > 0
    sq = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
    l2 = F.when(has, F.sqrt(sq))
    first = F.get(e, 0).cast("double")
    return embeddings.select(
        "vec_id", F.when(e.isNotNull(), F.size(e)).cast("int").alias("dims"), l2.alias("l2_norm"),
        F.when(has, total).alias("elem_sum"),
        F.when(has, F.array_position(e, F.array_max(present)) - 1).cast("int").alias("argmax"),
        F.when(first.isNotNull() & (l2 > 0), first / l2).alias("scaled_first"))


def fn_array(spark: SparkSession, base: str) -> DataFrame:
    return vector_stats(Tables(spark, base).embeddings)


def embedding_neighbors(spark: SparkSession, base: str) -> DataFrame:
    return cosine_top_k(Tables(spark, base).embeddings, "vec_id", "embedding", k=5)


# ---------------------------------------------------------------- category tree

def category_paths(categories: DataFrame) -> DataFrame:
    """Every (category, ancestor, distance) pair of the tree, self included at distance 0.

    Built by pointer doubling: each round joins the known ancestor pairs with
    themselves, doubling the distance covered, so a tree of depth d needs
    log2(d) rounds.  Parents that name no category end the chain there.
    """
    nodes = categories.select("category_id", "parent_id")
    known = nodes.select("category_id")
    edges = (nodes.filter(F.col("parent_id").isNotNull())
             .join(known.withColumnRenamed("category_id", "parent_id"), "parent_id", "left_semi"))
    closure = (nodes.select("category_id", F.col("category_id").alias("ancestor"), F.lit(0).alias("dist"))
               .unionByName(edges.select("category_id", F.col("parent_id").alias("ancestor"),
                                         F.lit(1).alias("dist"))))
    frontier = edges.select("category_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("dist"))
    # The frontier holds pairs at distance exactly 2^i; extend each by every known pair.
    while True:
        step = (frontier.alias("f")
                .join(closure.alias("c"), F.col("f.ancestor") == F.col("c.category_id"))
                .filter(F.col("c.dist") > 0)
                .select(F.col("f.category_id"), F.col("c.ancestor"),
                        (F.col("f.dist") + F.col("c.dist")).alias("dist")))
        fresh = step.join(closure, ["category_id", "ancestor"], "left_anti").distinct().checkpoint()
        if fresh.isEmpty():
            return closure
        closure = closure.unionByName(fresh).checkpoint()
        frontier = fresh


def category_revenue(categories: DataFrame, products: DataFrame, lines: DataFrame,
                     purchases: DataFrame, rates: DataFrame) -> DataFrame:
    """USD revenue of each category and of its whole subtree, with depth and path."""
    booked = with_usd_quote(booked_purchases(purchases), rates).filter(F.col("usd_per_unit").isNotNull())
    rate = booked.select("purchase_id", "usd_per_unit")
    good = (distinct_lines(lines).filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull()))
    worth = (good.join(rate, "purchase_id")
             .select("product_id", (line_value().cast("double") * F.col("usd_per_unit")).alias("usd")))
    per_product = worth.groupBy("product_id").agg(F.sum("usd").alias("usd"))
    cats = categories.select("category_id", "parent_id", "name")
    own = (per_product.join(products.select("product_id", "category_id"), "product_id")
           .join(cats.select("category_id"), "category_id")
           .groupBy("category_id").agg(F.sum("usd").alias("own_usd")))
    closure = category_paths(cats)
    depth = closure.groupBy("category_id").agg((F.max("dist")).cast("int").alias("depth"))
    named = closure.join(cats.select(F.col("category_id").alias("ancestor"), "name"), "ancestor")
    path = named.groupBy("category_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("dist"), F.col("name"))), False),
                                 lambda s: s["name"]), " > ").alias("path"))
    subtree = (closure.join(own, "category_id")
               .groupBy("ancestor").agg(F.sum("own_usd").alias("subtree_usd"))
               .withColumnRenamed("ancestor", "category_id"))
    return (cats.select("category_id").join(depth, "category_id").join(path, "category_id")
            .join(own, "category_id", "left").join(subtree, "category_id", "left")
            .select("category_id", "depth", "path",
                    F.coalesce("own_usd", F.lit(0.0)).alias("own_usd"),
                    F.coalesce("subtree_usd", F.lit(0.0)).alias("subtree_usd")))


def category_revenue_rollup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return category_revenue(t.categories, t.products, t.purchase_lines, t.purchases, t.currency_rates)
