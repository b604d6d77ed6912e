"""Queries that run the operators with production settings on a folder of corpus tables.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``embeddings.parquet`` (vec_id, embedding). Three of the queries have DuckDB reference
implementations, which the tests compare with the Spark results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.jaccard_join import SimilarityConfig, jaccard_classes
from txnlake.llm.language_id import identify_language, learn_profiles
from txnlake.llm.line_dedup import remove_repeated_lines
from txnlake.llm.mixing import MixConfig, cyclic_weights, plan_mix
from txnlake.llm.neighbours import VectorIndex
from txnlake.llm.packing import chunk_documents, pack_pieces
from txnlake.llm.quality import BASE_POLICY, apply_policy, build_quality_report
from txnlake.llm.secret_scan import BASE_RULES, scan_secrets
from txnlake.llm.token_store import write_token_store
from txnlake.llm.tokenizing import Encoder, vocabulary_path
from txnlake.sources.scratch import materialize, create_scratch_folder

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
SOURCE_MIX = MixConfig(share=1.0, max_epochs=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each document's connected component at Jaccard >= 0.85 on four-word shingles."""
    return jaccard_classes(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(4, 0.85)
    )


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
  FROM words WHERE len(w) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2
), links AS (
  SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
), reached(doc_id, via) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, other FROM reached JOIN links ON one = via
)
SELECT doc_id, n AS n_shingles, min(via) AS component_id,
  doc_id IN (SELECT one FROM links) AS is_linked
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return their positions and checksums."""
    encoder = Encoder(spark, vocabulary_path(VOCABULARY), SEQUENCE_END_ID)
    chunks = chunk_documents(
        read_table(spark, sf_dir, "documents"), encoder, SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with a 25% holdout."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.filter(~held_out))
    predictions = identify_language(docs.select("doc_id", "text"), profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store and read them back through its index."""
    path = create_scratch_folder(spark, "tokens").path_of("store")
    encoder = Encoder(spark, vocabulary_path(VOCABULARY), end_id=0)
    store = write_token_store(read_table(spark, sf_dir, "documents"), path, encoder)
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the quality report and evaluate it against the base and current policies."""
    report = materialize(
        build_quality_report(read_table(spark, sf_dir, "documents")), "ledger"
    )
    flagged_report = report.withColumn(
        "base_failed", ~BASE_POLICY.keeps(F.col("failures"))
    )
    return apply_policy(flagged_report).drop("evaluated")


QUALITY_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
    [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
    unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS phrase
  FROM parts
), repeats AS (
  SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY 1
), measured AS (
  SELECT doc_id, len(w) AS n_words,
    length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    len(lines) AS n_lines,
    len([1 FOR line IN lines IF regexp_matches(line, '[.!?"。][ \t\r]*$')]) AS n_finished_lines,
    length(regexp_replace(t, '[^\pL\pM]', '', 'g')) AS n_letters,
    len(regexp_extract_all(t, '\p{Lu}')) AS n_capitals
  FROM parts LEFT JOIN covered USING (doc_id)
)
SELECT *,
  ((n_words < 50)::int + 2 * (100 * n_repeat_words > 50 * n_words)::int
    + 4 * (100 * n_symbols > 10 * n_words)::int + 8 * (100 * n_dup_lines > 40 * n_lines)::int
    + 16 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::int
    + 32 * (100 * n_capitals > 50 * n_letters)::int + 64 * (100 * n_letters < 75 * word_chars)::int
    + 128 * (100 * n_finished_lines < 12 * n_lines)::int
    + 256 * (n_words < 4 * n_lines)::int)::bigint AS failures,
  failures & 3 > 0 AS base_failed, 2 AS policy_version,
  failures & 63 = 0 AND bit_count(failures >> 6) <= 1 AS kept
FROM measured
"""


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for each id that is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n
  FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
  SELECT doc_id, n AS first_n, lead(n, 2) OVER w AS last_n,
    [line, lead(line) OVER w, lead(line, 2) OVER w] AS content
  FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
  WINDOW w AS (PARTITION BY doc_id ORDER BY n)
), later AS (
  SELECT * FROM windows WHERE last_n IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_n) > 1
), covered AS (
  SELECT DISTINCT doc_id, unnest(range(first_n, last_n + 1)) AS n, true AS gone FROM later
)
SELECT doc_id,
  CASE WHEN count(line) > 0
    THEN coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (gone IS NULL), '') END AS text,
  count(line) AS n_lines, count(gone) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, n) GROUP BY doc_id
"""
