"""Corpus jobs over a folder of tables: one function ``(spark, data_dir)`` per job.

``data_dir`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ...),
``benchmark.parquet`` (``item_id``, ``text``), ``labels.parquet`` (``doc_id``, ``quality``),
``pages.parquet`` (``page_id``, ``url``, ``html``) and ``embeddings.parquet`` (``vec_id``,
``embedding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.llm import (
    bpe,
    contamination,
    content_sort,
    inner_products,
    language,
    licences,
    main_text,
    ngram_join,
    quality,
    repeated_lines,
    secret_scan,
    whitening,
    word_runs,
)
from ratecast.llm.tables import id_fold, table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality; ``held_out`` marks those whose labels the model never saw."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels").where(id_fold("doc_id", 3) != 1))
    return quality.score(docs, model).select(
        "doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    found = main_text.extract(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles, directly or through others."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=90)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of equal texts and whether it is the one that stays."""
    return content_sort.text_classes(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return contamination.leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of credentials in each document; ``base_sha256`` digests those without a checksum of their own."""
    found = secret_scan.scan(table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts without passages that an earlier document or line already has."""
    return repeated_lines.drop_repeated_lines(table(spark, data_dir, "documents"))


def language_network(docs: DataFrame) -> language.ByteNetwork | None:
    """A language model from the labelled documents, a fourth of which are held out."""
    return language.train(docs.where(id_fold("doc_id", 4) != 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; ``held_out`` marks those that the model never saw."""
    docs = table(spark, data_dir, "documents")
    found = language.identify(docs, language_network(docs))
    return found.select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence or carry a licence notice."""
    return licences.licences(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of the tokens and of the decoded text."""
    found = bpe.encode_decode(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the eight leading components; ``deviation`` is null where it leaves 64 bits."""
    found = whitening.whiten(table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each text and the one with the most periods, with digests of all runs and of the text without them.

    ``docs`` has ``doc_id`` and ``text``.
    """
    # Products compare length / period exactly; the first of equal runs stays.
    stronger = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.reduce("runs", none, lambda best, run: F.when(stronger(best, run), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", *[run[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    found = word_runs.periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def strongest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return inner_products.top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
