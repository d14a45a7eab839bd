"""Corpus jobs over the input tables, one function ``(spark, data_dir) ->
DataFrame`` each. They run the operators of this package with production
parameters on whole tables; tokenizer files come from ``TOKENIZER_DIR``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiltline.llm import (
    balanced_packing, byte_bpe, conversations, html_text, language, packing, simhash, source_divergence,
    toxicity, vector_codes, vector_graph, warc)
from quiltline.llm.batches import held_out
from quiltline.session import new_run_dir, read_input

#: Rank file of the byte-level vocabulary and tokenizer file of the word-level one.
BYTE_RANKS, WORD_TOKENIZER = "byte_bpe_50k.tiktoken", "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels:
    ``(doc_id, held_out, score, predicted, offending)``."""
    docs = read_input(spark, data_dir, "documents")
    model = toxicity.fit_on_sample(docs.filter(~held_out("doc_id")), read_input(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "offending")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and checksums of
    the ids and of the decoded bytes."""
    ranks = tokenizer_file(BYTE_RANKS)
    tokens = byte_bpe.encode_texts(read_input(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_tokens(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged conversations without snapshots of longer ones, rendered for
    training."""
    return conversations.format_chats(read_input(spark, data_dir, "conversations"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_input(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them:
    ``(doc_id, held_out, lang_pred, score)``."""
    docs = read_input(spark, data_dir, "documents")
    network = language.fit_on_sample(docs.filter(~held_out("doc_id")))
    return language.identify(docs, network).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page: ``(page_id, url, text, n_chars)``."""
    pages = read_input(spark, data_dir, "pages")
    return html_text.extract_text(pages, keep=["url"]).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every 50th embedding among all others."""
    vectors = read_input(spark, data_dir, "embeddings")
    return vector_graph.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, repeated payloads once, and list the archives:
    size, digest and type per page, and the page that a revisit refers to.
    Payloads of responses are read back and checked against their digests."""
    path = new_run_dir(spark, "archives") + "/pages"
    warc.write_archives(read_input(spark, data_dir, "pages"), path)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    stored = warc.read_archives(spark, path)
    return stored.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: one row per piece with
    its place in its document and in its sequence."""
    return packed_pieces(read_input(spark, data_dir, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file(WORD_TOKENIZER))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length",
                                             F.crc32("token_ids").alias("ids_crc32")))


def code_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every embedding by a code of eight bytes: code, squared error,
    the error summed over its label, and a checksum of the codebooks."""
    codes, books = vector_codes.encode_vectors(read_input(spark, data_dir, "embeddings"), ["vec_id", "label"])
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    checksum = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def pack_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens that cost about the same:
    one row per piece with its place in its document and in its sequence."""
    pieces = balanced_packing.pack_texts(read_input(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which
    words each source has more often than its language."""
    return source_divergence.compare_sources(read_input(spark, data_dir, "documents"))
