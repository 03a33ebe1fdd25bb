"""The corpus operators applied to the whole tables of a folder.

Each function takes a session and the folder and returns one row per document,
page, or vector and component.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.exact_dedup import exact_duplicates
from txnrisk.llm.language_id import fit, predict
from txnrisk.llm.line_dedup import drop_shared_lines
from txnrisk.llm.merkle_manifest import verify_documents
from txnrisk.llm.near_dedup import near_duplicates
from txnrisk.llm.personal_data import find_personal_data
from txnrisk.llm.piece_codec import encode
from txnrisk.llm.quality_rules import judge
from txnrisk.llm.secret_scan import find_secrets
from txnrisk.llm.slot_sharding import assign_shards
from txnrisk.llm.source_mixing import mix_sources
from txnrisk.llm.spans import joined, written
from txnrisk.llm.web_archive import read_archives, write_archives
from txnrisk.llm.whitening import whiten
from txnrisk.session import run_folder
from txnrisk.sources.tables import read_table


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(spark, docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and whether it stays."""
    return near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row that stays for every document, by equal text without white space."""
    return exact_duplicates(spark, read_table(spark, tables_dir, "documents"))


def byte_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document when 24 shards hold nearly equal bytes."""
    placed = assign_shards(spark, read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                         "map_version")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(spark, read_table(spark, tables_dir, "documents"))
    kinds = {kind: F.col(kind) for kind in ["email", "ip", "card", "phone"]}
    order = F.create_map(*(F.lit(x) for pair in zip(kinds, range(len(kinds))) for x in pair))
    # Both lists go by kind first and by start second.
    strict = F.transform(written(kinds), _kind_first)
    added = F.transform("added", lambda s: F.struct(order[s["kind"]].alias("order"),
                                                    s["start"].alias("start"), s["end"].alias("end"),
                                                    s["kind"].alias("kind")))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined(F.array_sort(strict)), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat(strict, added))).alias("spans"))


def _kind_first(span: Column) -> Column:
    return F.struct(span["order"].alias("order"), span["start"].alias("start"),
                    span["end"].alias("end"), span["kind"].alias("kind"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of secrets in every document."""
    found = find_secrets(spark, read_table(spark, tables_dir, "documents"))
    kinds = {kind: F.col(kind) for kind in ["assign", "access", "hex", "random"]}
    strict = written({kind: kinds[kind] for kind in ["assign", "access", "hex"]})
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined(F.array_sort(strict)), 256).alias("base_sha256"),
        joined(F.array_sort(written(kinds))).alias("spans"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    return judge(spark, read_table(spark, tables_dir, "documents"),
                 read_table(spark, tables_dir, "labels"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by models learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                       "rejected")


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(spark, docs).select("doc_id", "source", "turn", "place")


def merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The proof of every document, with about a seventh of them tampered with on the way."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    received = {"n_chars": F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    return verify_documents(spark, read_table(spark, tables_dir, "documents"), received)


def embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along each of the first eight principal components."""
    whitened = whiten(spark, read_table(spark, tables_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return whitened.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened",
        "part.explained", "identity_error")


def web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record of every page, read back from archives that hold each payload once."""
    folder = f"{run_folder(spark, 'web_archive')}/archives"
    write_archives(spark, read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def piece_encoding(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The pieces of every document and whether they decode to its text again.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR
    names, unless ``model_path`` names another.
    """
    model = read_model(model_path)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, model, check=True)


def read_model(model_path: str | None = None) -> bytes:
    """The content of a vocabulary file on the driver; executors get it with the task."""
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    return path.read_bytes()
