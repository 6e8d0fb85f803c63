"""Queries that run each corpus operator with production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``labels``
(doc_id, toxic) and ``benchmark`` (item_id, text) as Parquet. The SQL constants are DuckDB reference implementations
that the tests compare the queries against. They are not designed to scale.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
)

from parcelshift.llm.bpe import Tokenizer, encode_and_decode
from parcelshift.llm.corpus import read_table
from parcelshift.llm.decontamination import find_contamination
from parcelshift.llm.fingerprints import fingerprint, to_hex
from parcelshift.llm.html_text import extract_main_text
from parcelshift.llm.line_dedup import dedup_lines
from parcelshift.llm.near_dedup import find_near_duplicates
from parcelshift.llm.signatures import SimilarityConfig
from parcelshift.llm.substring_dedup import dedup_substrings
from parcelshift.llm.toxicity import SubwordModel, score_toxicity, train_toxicity
from parcelshift.llm.url_rules import apply_url_rules
from parcelshift.llm.warc import read_warc, with_originals, write_warc
from parcelshift.sources.scratch import materialize, resolve_output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article and return page_id, url, text and n_chars (length in code points)."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, which is independent of paragraph order."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", to_hex(fingerprint("text")).alias("fingerprint")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record with its full payload's size and digest.

    ``refers_to`` is the page whose response holds a revisit's payload. The archives are kept in ``output``, if given.
    """
    warc_dir = str(resolve_output_folder(spark, output))
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir).select(
        col("fields")["warc-page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return with_originals(materialize(records)).select(
        "page_id",
        *(
            coalesce(f"original.{name}", name).alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train a toxicity model on the labelled documents, holding out a third of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching crawl policy rule and verdict."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rules)).toDF("host", "path", "verdict")
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    return tokenized(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the ``token_digests`` columns plus ``token_ids``.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_and_decode(
        docs.select("doc_id", "text"), Tokenizer.from_file(docs.sparkSession, path)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, along with the removed line spans."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed", "removed_spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component at a similarity threshold of 0.85, and whether the document is kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        similarity=SimilarityConfig(threshold=0.85),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, with a SHA-256 digest of the remainder."""
    return dedup_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment (0 if no match) and matched benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        "matches",
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT
        row_number() OVER () AS number,
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM places
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
