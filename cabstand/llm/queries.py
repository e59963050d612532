"""Queries that run each operator on a full corpus table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha1,
    sha2,
    size,
    transform,
)

from cabstand.llm.bpe import BytePairCodec, decode_ids, encode_texts
from cabstand.llm.corpus import (
    read_documents,
    read_table,
    spread,
    resolve_tokenizer_path,
)
from cabstand.llm.extraction import extract_main_text, fit_labeller
from cabstand.llm.jaccard import jaccard_components
from cabstand.llm.language import fit_languages, identify_languages
from cabstand.llm.neighbours import nearest_neighbours
from cabstand.llm.packing import pack_documents
from cabstand.llm.search import build_index, search
from cabstand.llm.secret_scan import PATTERN_RULES, SecretScanner, find_secrets
from cabstand.llm.shingles import SimilarityThreshold
from cabstand.llm.warc import read_archives, resolve_revisits, write_archives
from cabstand.scratch import materialize, scratch_path

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_STEP = 20
FOLDS = 5


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component and degree at Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        spread(read_documents(spark, corpus_dir)),
        SimilarityThreshold(words=4, percent=85),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0), k=20
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, corpus_dir, "pages")
    extracted = extract_main_text(spread(pages), fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(BPE_RANKS_FILE))
    encoded = encode_texts(spread(read_documents(spark, corpus_dir)), codec)
    return decode_ids(encoded, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def related_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of each document whose id is divisible by 20."""
    documents = read_documents(spark, corpus_dir)
    return search(
        build_index(spread(documents)),
        documents.filter(col("doc_id") % QUERY_ID_STEP == 0),
        k=10,
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 20% marked ``held_out`` from training."""
    documents = read_documents(spark, corpus_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    predictions = identify_languages(
        spread(documents), fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, read them back and return each record's metadata."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(spread(read_table(spark, corpus_dir, "pages")), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_sha1": sha1("payload"),
    }
    records = read_archives(spark, archive_dir).withColumns(payload_columns)
    headers = materialize(
        records.select("page_id", "record_type", "payload_digest", *payload_columns)
    )
    return resolve_revisits(headers, inherited=list(payload_columns)).select(
        "page_id",
        "payload_bytes",
        col("payload_sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document counts and a digest of full pattern matches, plus all spans including entropy findings."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        spread(read_documents(spark, corpus_dir)), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement."""
    pieces = pack_documents(
        read_documents(spark, corpus_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER_FILE),
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
