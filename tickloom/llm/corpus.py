"""Corpus table reader and the default settings shared by the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.mixing import MixRecipe
from tickloom.llm.quality import DocumentFields

#: Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
DOCUMENT_FIELDS = DocumentFields(host="source", path="lang")
#: Among exact duplicates, keep the latest document, which has the largest id.
EXACT_DEDUP_KEEP = "largest"
RECIPE = MixRecipe(weights=(5, 2, 1), budget=1.5, max_repeats=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from the Parquet file or directory of that name."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
