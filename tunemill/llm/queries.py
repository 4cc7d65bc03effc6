"""Queries that run the text operators with production settings on datasets in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.boilerplate import drop_boilerplate
from tunemill.llm.byte_bpe import tokenizer_path
from tunemill.llm.corpus import DOCUMENTS, PAGES, load_corpus
from tunemill.llm.exact_dedup import find_duplicates
from tunemill.llm.language import SignalColumns, identify_languages
from tunemill.llm.language_model import LanguageModel
from tunemill.llm.licenses import scan_licenses
from tunemill.llm.near_dedup import find_near_duplicates
from tunemill.llm.packing import chunk_documents, pack
from tunemill.llm.pii import PiiDetector
from tunemill.llm.pii_mentions import BASE_KINDS
from tunemill.llm.quality import evaluate_quality
from tunemill.llm.sentence_pieces import SentencePieceTokenizer
from tunemill.llm.warc import WebArchive, resolve_revisits
from tunemill.runtime import materialize, scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, ``kept`` flag and failed rules.

    ``base_failed`` flags documents that should be dropped regardless of the configured thresholds:
    those with fewer than 20 words, or with over 30% of their words in repeated passages.
    """
    base_failed = "(n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"kept AND NOT {base_failed} AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, formatted as ``kind:start:end``.

    The per-kind counts and ``base_sha256`` cover the four format-validated kinds. ``n_added``
    counts the remaining spans: access keys and identifiers detected from context.
    """
    pii_spans = PiiDetector(DOCUMENTS.read(spark, data_dir)).spans()

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_spans = filter_spans(*BASE_KINDS)
    return pii_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base_spans)).cast("long").alias("n_added"),
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ``ids`` and whether they round-trip losslessly."""
    tokenizer = SentencePieceTokenizer(
        spark, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = tokenizer.encode(DOCUMENTS.read(spark, data_dir))
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the position and text of each notice."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, transitively linking texts that share 75% of their 5-word shingles."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and pick one to keep from each group."""
    return find_duplicates(DOCUMENTS.read(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Archive all pages to ``folder`` or scratch space, then read back per-record metadata."""
    archive = WebArchive(spark, folder or scratch_folder(spark, "archive"))
    archive.write(PAGES.read(spark, data_dir))
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        archive.records().withColumns(payload_stats).drop("url", "payload")
    )
    resolved = resolve_revisits(records, list(payload_stats))
    return resolved.select("page_id", *payload_stats, "record_type", "refers_to")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page with a model fit on the document labels."""
    model = LanguageModel.fit(DOCUMENTS.read(spark, data_dir))
    texts = load_corpus(spark, data_dir)
    signals = SignalColumns(host="host", declared="declared")
    return identify_languages(texts, model, signals, keep=["doc_id", "page_id"])


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a host (for pages) or a source (for documents)."""
    cleaned = drop_boilerplate(
        load_corpus(spark, data_dir).drop("declared"), id_column="id"
    )
    return cleaned.drop("id")


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_layout`` for all documents."""
    return packing_layout(DOCUMENTS.read(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(docs, tokenizer_file, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
