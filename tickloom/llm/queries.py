"""Predefined queries ``(spark, tables) -> DataFrame`` that apply each operator to a full table in a corpus folder.

The queries return digests instead of texts and token ids, so that runs are cheap to compare. Where a result can be
expressed in DuckDB SQL, the reference SQL follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from tickloom.llm import corpus
from tickloom.llm.corpus import read_corpus
from tickloom.llm.exact_dedup import find_exact_duplicates
from tickloom.llm.mixing import build_mix_report
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.quality import classify_quality
from tickloom.llm.suffix_dedup import remove_repeated_substrings
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.llm.tokenizing import BpeCodec, round_trip
from tickloom.llm.top_k import quantize, top_k_neighbours
from tickloom.llm.warc import read_archives, resolve_revisits, write_archives
from tickloom.llm.word_memo import read_tokenizer_definition
from tickloom.workspace import create_scratch_folder


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality from its text and the priors of its source and language."""
    documents, labels = (
        read_corpus(spark, tables, name) for name in ("documents", "labels")
    )
    return classify_quality(documents, labels, corpus.DOCUMENT_FIELDS)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 75% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(read_corpus(spark, tables, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    vectors = read_corpus(spark, tables, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return top_k_neighbours(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""


def exact_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a group of exact duplicates."""
    return find_exact_duplicates(
        read_corpus(spark, tables, "documents"), keep=corpus.EXACT_DEDUP_KEEP
    )


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    tokenizer = read_tokenizer_definition(corpus.TOKENIZER_FILE)
    write_token_files(
        read_corpus(spark, tables, "documents"),
        folder,
        tokenizer,
        corpus.END_OF_DOCUMENT_ID,
    )
    documents = read_token_files(spark, folder)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    codec = BpeCodec(read_tokenizer_definition(corpus.TOKENIZER_FILE))
    return round_trip(read_corpus(spark, tables, "documents"), codec).select(
        "doc_id", *token_digests()
    )


def token_digests() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for the output of `round_trip`."""
    return [
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of at least 200 bytes, and hash the remaining bytes."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_substrings(
        read_corpus(spark, tables, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    folder = create_scratch_folder(spark, "archives")
    write_archives(read_corpus(spark, tables, "pages"), folder)
    records = resolve_revisits(read_archives(spark, folder))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads"""


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    return build_mix_report(read_corpus(spark, tables, "documents"), corpus.RECIPE)
