"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the documents table schema and drop any extra columns, regardless of
name. Text is never truncated, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.columns import WORD_PATTERN
from txnlake.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from txnlake.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from txnlake.llm.line_dedup import remove_repeated_lines
from txnlake.llm.mixing import cyclic_weights, mix_documents
from txnlake.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from txnlake.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    SOURCE_MIX,
    SOURCE_WEIGHTS,
    VOCABULARY,
    read_table,
)
from txnlake.llm.tokenizing import Encoder, vocabulary_path
from txnlake.session import build_session
from txnlake.sources.scratch import create_scratch_folder, materialize_in

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages and fill in missing labels.

    Rows whose text is null or has no letters are dropped. Each row is classified by text only.
    """
    scored_df = identify_language(docs, learn_profiles(docs))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled_df = scored_df.filter(is_known).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return labelled_df.select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents left with no words.

    Null ids sort first. Rows with the same id and text are treated as one document.
    """
    clean_df = remove_repeated_lines(docs).filter(F.col("text").rlike(WORD_PATTERN))
    return clean_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Clusters use a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with a null id
    or no words are retained. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(5, 0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample whole documents to match the target source weights.

    Upsampled copies keep the original id. A null source is treated as its own source, and null
    text counts as zero words. Duplicate rows are sampled together.
    """
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_documents(docs.select(*DOCUMENT_COLUMNS), weights, SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the 16-bit token ids of each document chunk and its position in a packed sequence.

    Null text encodes to just the end token. All rows are packed, even with null or duplicate ids.
    """
    encoder = Encoder(spark, vocabulary_path(VOCABULARY), SEQUENCE_END_ID)
    chunks_df = chunk_documents(docs, encoder, SEQUENCE_TOKENS, encoder.narrowest_type)
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Each intermediate output is deleted as soon as the next stage's output is fully written.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = None
    for name, stage in STAGES:
        previous_folder = folder
        folder = create_scratch_folder(spark, f"stage-{name}")
        docs = materialize_in(folder, "", stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed sequences")
    arguments = parser.parse_args()
    placed = run(build_session("corpus-pipeline"), arguments.folder)
    assemble_sequences(placed).write.parquet(arguments.output)
