"""Queries that run each corpus operator on its full table in ``sf_dir`` with production settings.

Where a result, or its leading columns, can be expressed in SQL, the equivalent DuckDB query follows the function.
"""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.archive import ContentArchive
from hemline.llm.decontamination import WORD_PATTERN, find_contamination
from hemline.llm.language_model import score_documents
from hemline.llm.licences import scan_licences, train_licence_classifier
from hemline.llm.minhash import MinHasher
from hemline.llm.mixing import mix_sources
from hemline.llm.near_duplicates import group_near_duplicates
from hemline.llm.neighbours import NeighbourIndex
from hemline.llm.quality import score_quality
from hemline.llm.secrets import PLAIN_KINDS, find_secrets
from hemline.llm.text import NON_WHITESPACE_PATTERN
from hemline.llm.url_filter import (
    SiteRule,
    match_site_rule,
    classify_urls,
    mine_rules,
    url_host,
    url_path,
)
from hemline.llm.warc import header_field, build_warc_records
from hemline.runtime import new_work_folder

SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching items."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


CONTAMINATION_COUNTS_SQL = rf"""
    WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS words FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS words, least(len(words), 10) AS width
              FROM benchmark WHERE width > 0),
    windows AS (SELECT item_id, words[i : i + width - 1] AS run FROM items, range(1, len(words) - width + 2) AS r(i)),
    runs AS (SELECT doc_id, i, width, words[i : i + width - 1] AS run
             FROM texts, (SELECT DISTINCT width FROM items), range(1, len(words) - width + 2) AS r(i)),
    hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS place
             FROM runs JOIN windows USING (run))
    SELECT doc_id, min(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on documents labelled good."""
    return score_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using :data:`SITE_RULES`, falling back to rules mined from labelled pages.

    A page's training label comes from its matching site rule. If none matches, it is labelled as
    blocked when a ``labels`` row with its id marks it as toxic or low quality.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    labels_by_page = read_table(spark, sf_dir, "labels").groupBy(
        F.col("doc_id").alias("page_id")
    )
    labelled_pages = pages.join(
        labels_by_page.agg(F.expr("any(toxic = 1 OR quality = 0) AS bad")),
        "page_id",
        "left",
    )
    site_match = match_site_rule(
        url_host(F.col("url")), url_path(F.col("url")), SITE_RULES
    )
    mined_rules = mine_rules(
        labelled_pages.select(
            "url", F.coalesce(site_match.verdict == "block", "bad").alias("blocked")
        )
    )
    classified_pages = classify_urls(pages, SITE_RULES, mined_rules)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


FITTING_SITE_RULES_SQL = f"""
    WITH rules(site, prefix) AS (VALUES {", ".join(str((rule.host, rule.path)) for rule in SITE_RULES)}),
    urls AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['text', 'path']) AS parts
             FROM pages),
    located AS (SELECT page_id, {_LOWER_TEXT} AS host, path FROM (SELECT page_id, parts.* FROM urls))
    SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
    FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix) GROUP BY ALL
"""


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip each page's WARC record through a content-addressed archive in the shared folder."""
    archive = ContentArchive(spark, new_work_folder(spark, "web-archive"))
    archive.store(
        build_warc_records(read_table(spark, sf_dir, "pages"), datetime.now(UTC))
    )
    head = F.col("head")
    return archive.captures().select(
        header_field(head, "Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field(head, "WARC-Type").alias("record_type"),
        header_field(head, "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


RESPONSES_AND_REVISITS_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', latest, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS latest FROM pages)
"""


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence families declared in each document's paragraphs."""
    documents = read_table(spark, sf_dir, "documents")
    return scan_licences(documents, train_licence_classifier(documents))


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match count per plain credential pattern and the spans of all its secrets."""
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda span: span.kind.isin(*kinds))

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_KINDS
        ),
        F.sha2(
            _format_spans(filter_by_kind(*PLAIN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(secrets, "kind", "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose five-word shingles have at least 85% Jaccard similarity."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHasher(min_percent=85)
    )


SHINGLE_COMPONENTS_SQL = f"""
    WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{NON_WHITESPACE_PATTERN}') AS words FROM documents),
    shingles AS (SELECT DISTINCT doc_id,
                        unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS run
                 FROM texts WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(run) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (run)
              GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
              HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
    reached(doc_id, other) AS (SELECT doc_id, doc_id FROM texts
                               UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a training order with the same token count as the corpus, upsampling small sources."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of the documents from model training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, sf_dir, "documents"), is_held_out)


WORD_COUNT_SCORES_SQL = f"""
    WITH RECURSIVE bytes AS (SELECT doc_id, doc_id::VARCHAR AS digits FROM documents),
    crc(doc_id, digits, step, state) AS (
        SELECT doc_id, digits, 0, 4294967295::BIGINT FROM bytes
        UNION ALL
        SELECT doc_id, digits, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
        FROM (SELECT *, xor(state, if(step % 8 = 0, ascii(digits[step // 8 + 1]), 0)) AS fed FROM crc)
        WHERE step < 8 * length(digits)),
    folds AS (SELECT doc_id, xor(arg_max(state, step), 4294967295) % 7 = 2 AS held_out FROM crc GROUP BY doc_id),
    tokens AS (SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWER_TEXT}, '{NON_WHITESPACE_PATTERN}') || [' ']) AS token
               FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           fsum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
