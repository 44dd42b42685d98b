"""One ``(spark, base)`` entry point per operator, over whole tables.

``base`` is a folder or store path with the tables as Parquet: ``documents``, ``labels``,
``embeddings``, ``benchmark`` and ``pages``.  Texts, spans and ids that an operator returns are reduced to
counts and checksums here, so results are easy to keep and compare.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (bpe, embeddings, languages, licenses, near_duplicates, packing,
                          personal_data, quality_rules, repetition, search, sharding, toxicity,
                          warc)
from tillbook.session import checkpoint_root


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    return toxicity.toxicity(_documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: numbers by kind, a checksum of their places, all places.

    ``spans`` also has the words that disclose an entity, as kind ``term``.
    """
    found = personal_data.personal_data(_documents(spark, base))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS if kind != "term"]
    terms = F.transform("terms", lambda t: F.struct(F.lit("term").alias("kind"), t["start"],
                                                    t["end"]))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_text("spans"), 256).alias("base_sha256"),
        personal_data.span_text(F.concat("spans", terms)).alias("spans"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.licenses(_documents(spark, base))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class of near-duplicates of every document, and the one that stays."""
    return near_duplicates.near_duplicate_classes(_documents(spark, base))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every embedding, and the one that stays."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """16 shards whose numbers of documents differ by one at most."""
    return sharding.balanced_shards(_documents(spark, base), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality_rules.quality(_documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Main language of every document, learned from three quarters of them."""
    docs = _documents(spark, base)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                          F.lit(False))
    model = languages.fit_languages(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        languages.languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score", F.size("found.spans").alias("n_spans"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as checksums."""
    spec = bpe.tokenizer_file("word_bpe_49k.json")
    return bpe.encoded_documents(_documents(spark, base), spec).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.packed(_documents(spark, base), bpe.tokenizer_file("byte_bpe_50k.json"), 2048)


def repetition_in_documents(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, checksums.

    ``collapsed_sha256`` is of the text that keeps one period of every run.
    """
    found = docs.select("doc_id", repetition.periodic_runs(F.col("text")).alias("found"))
    runs = F.col("found.runs")
    # exact comparison of length / period; the first of equal ones stays
    most = F.reduce(runs, runs[0], lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size(runs).cast("long").alias("n_runs"),
                         F.when(F.size(runs) > 0, most).alias("most"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                         F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                    F.floor(1000 * F.col("most.length") / F.col("most.period"))
                    .alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most, by their terms."""
    return search.ranked_documents(_documents(spark, base),
                                   spark.read.parquet(f"{base}/benchmark.parquet"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages into WARC archives in the shared checkpoint folder and read them back."""
    folder = f"{checkpoint_root(spark)}/tillbook-archives/{uuid.uuid4().hex}"
    index = warc.write_archives(spark.read.parquet(f"{base}/pages.parquet"), folder)
    return warc.read_records(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
