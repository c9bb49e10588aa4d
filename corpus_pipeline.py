"""From raw documents to training tokens: filter by quality, deduplicate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last return rows of
``docs`` with any extra columns preserved. Every stage accepts an empty DataFrame, and texts are never truncated.
Run with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import corpus
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.mixing import mix_sources
from tickloom.llm.near_dedup import drop_near_duplicates
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import token_digests
from tickloom.llm.steps import stored
from tickloom.llm.tokenizing import BpeCodec, round_trip
from tickloom.llm.word_memo import read_tokenizer_definition
from tickloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels.

    Null texts and texts without words are also dropped. Null ids, sources and languages are allowed, and duplicate
    rows are preserved.
    """
    return drop_low_quality(
        docs, corpus.read_corpus(spark, sf_dir, "labels"), corpus.DOCUMENT_FIELDS
    )


def dedup_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (nulls last).

    Fully identical rows also collapse to one. Null text is treated as an empty string.
    """
    return drop_exact_duplicates(docs, keep=corpus.EXACT_DEDUP_KEEP)


def dedup_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster, plus all rows with a null id or no words."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Copies keep their ``doc_id``.

    A null source is treated as a separate source, null text counts as zero words, and duplicate rows are kept or
    dropped together.
    """
    return mix_sources(docs, corpus.RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text. Null text yields no tokens."""
    codec = BpeCodec(read_tokenizer_definition(corpus.TOKENIZER_FILE))
    return round_trip(docs, codec).select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exactly),
    ("near_dedup", dedup_nearly),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = corpus.read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.out)
