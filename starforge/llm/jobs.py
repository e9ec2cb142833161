"""Jobs over whole tables, each a function of the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm import archive, token_totals
from starforge.llm.byte_pairs import decode_texts, encode_texts
from starforge.llm.decontaminate import find_contamination
from starforge.llm.divergence import source_divergence
from starforge.llm.language import identify_languages, train_languages
from starforge.llm.near_duplicates import near_duplicates
from starforge.llm.packing import pack_documents
from starforge.llm.secrets import KINDS, scan_secrets
from starforge.llm.shared_lines import remove_shared_lines
from starforge.llm.similar_vectors import similar_vectors
from starforge.llm.tokens import BYTE_TOKENIZER, TOKENIZER, tokenizer_path
from starforge.session import scratch_dir
from starforge.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(_table(spark, root, "documents"))


HELD_OUT = "pmod(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)), 4) = 2"


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter of them."""
    docs = _table(spark, root, "documents").selectExpr("doc_id", "text", "lang", f"{HELD_OUT} AS held_out")
    model = train_languages(docs.where("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to compressed web archives and return what reading them back gives."""
    path = scratch_dir(spark, "archives")
    archive.write_archives(_table(spark, root, "pages"), path)
    return archive.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    A first batch estimates tokens from the recorded lengths, so that totals are
    there before any text is read; a second one revises them to the exact counts.
    """
    path, version = scratch_dir(spark, "token-totals"), TOKENIZER.split(".")[0]
    docs = _table(spark, root, "documents")
    estimated = docs.selectExpr("source", "lang", f"'{version}' AS tokenizer", "coalesce(n_chars, 0) DIV 4 AS tokens")
    token_totals.commit_batch(token_totals.signed_changes(None, estimated), path, "estimates")
    counted = token_totals.count_tokens(docs, tokenizer_path(), version, keep=["source", "lang"])
    token_totals.commit_batch(token_totals.signed_changes(estimated, counted), path, "counts")
    return token_totals.token_totals(spark, path)


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_shared_lines(_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = find_contamination(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.selectExpr("doc_id", "n_words", "n_hit", "CAST(size(items) AS BIGINT) AS n_items",
                            "sha2(array_join(array_sort(items), ','), 256) AS items_sha256", "contaminated", "spans")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document.

    English documents are scanned first.  The scan of all documents finds them in
    the ledger and reads only the texts that are left.
    """
    docs, ledger = _table(spark, root, "documents"), scratch_dir(spark, "secrets-ledger")
    scan_secrets(docs.where("lang = 'en'").select("doc_id", "text"), ledger)
    found = scan_secrets(docs.select("doc_id", "text"), ledger)
    count = lambda kind: f"CAST(size(filter(secrets, s -> s.kind = {kind})) AS BIGINT)"
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return found.selectExpr(
        "doc_id", *[f"{count(k)} AS n_{name}" for k, name in enumerate(KINDS)],
        f"array_join(transform(secrets, s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',') AS spans").selectExpr(
        "doc_id", "n_assign", "n_access", "n_hex", "sha2(spans, 256) AS base_sha256", "spans")


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates under the same label and its group."""
    return similar_vectors(_table(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_path())


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-pair ids, and the digest of the text decoded from them."""
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), path)
    return decode_texts(encoded.select("doc_id", "ids"), path).selectExpr(
        "doc_id", "CAST(octet_length(ids) DIV 4 AS BIGINT) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How much the sources of each language differ in their words, and which words mark each source."""
    return source_divergence(_table(spark, root, "documents"))
