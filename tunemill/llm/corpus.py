"""Text datasets in a data directory, and regex-based helpers to extract fields from web pages."""

from html import unescape

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources.datasets import BIGINT, TEXT, Dataset, schema_of

DOCUMENTS = Dataset(
    "documents",
    schema_of(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT),
)
PAGES = Dataset("pages", schema_of(page_id=BIGINT, url=TEXT, html=TEXT))

# Elements that start a new line, and the most common HTML entities.
_BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dt footer h[1-6] header hr li main nav ol p pre"
    " section table td th title tr ul"
)
_HTML_ENTITIES = (
    "&nbsp;",
    "&copy;",
    "&middot;",
    "&quot;",
    "&#39;",
    "&lt;",
    "&gt;",
    "&amp;",
)

_HIDDEN_CONTENT = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
_BLOCK_TAGS = rf"(?i)(?:</?(?:{'|'.join(_BLOCK_ELEMENTS.split())})\b[^<>]*+>)++"
_OTHER_TAG = r"<[/!a-zA-Z][^<>]*+>"


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments and tags, putting each block element on its own line."""
    text = F.regexp_replace(
        F.regexp_replace(html, _HIDDEN_CONTENT, ""), _BLOCK_TAGS, "\n"
    )
    text = F.regexp_replace(text, _OTHER_TAG, "")
    for entity in _HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(unescape(entity)))
    return F.btrim(text, F.lit("\n"))


def extract_declared_language(html: Column) -> Column:
    """Return the ``lang`` attribute of the root element, or null if absent."""
    tag = F.regexp_extract(
        html, r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z0-9_-]+)""", 1
    )
    return F.nullif(tag, F.lit(""))


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or leading ``www.``; null if absent."""
    host = F.regexp_extract(
        F.lower(url), r"^\s*[a-z]+://(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents and pages into one corpus with ``host``, ``declared`` language and ``text``.

    Each row has either a ``doc_id`` or a ``page_id``, coalesced into ``id``. Documents use their
    source as the host and have no declared language.
    """
    documents = DOCUMENTS.read(spark, data_dir).selectExpr(
        "doc_id",
        "bigint(NULL) AS page_id",
        "source AS host",
        "string(NULL) AS declared",
        "text",
    )
    html = F.col("html")
    pages = PAGES.read(spark, data_dir).select(
        F.lit(None),
        "page_id",
        extract_host(F.col("url")),
        extract_declared_language(html),
        extract_visible_text(html),
    )
    return documents.union(pages).withColumn("id", F.coalesce("doc_id", "page_id"))
