"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is written to Parquet
before the next one starts. All stages but the last return the ``documents`` schema; extra input columns are dropped.
Texts are never truncated, and every stage returns an empty table for an empty input.
"""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from nightledger.folders import resolve_output_dir
from nightledger.llm.jaccard_join import JaccardJoin
from nightledger.llm.jobs import TRAINING_MIX, read_corpus
from nightledger.llm.language_id import LanguageModel
from nightledger.llm.sentence_pieces import DEFAULT_MODEL, PieceCodec
from nightledger.llm.substring_dedup import remove_repeated_passages
from nightledger.sources.stages import StageCache
from nightledger.sources.tables import input_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_JOIN = JaccardJoin(shingle_words=5, threshold=0.8)
PASSAGE_WORDS = 13


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not at least half in one of the corpus languages.

    The classifier is trained on the documents' ``lang`` labels. Unlabelled documents can still pass the filter, and
    duplicate rows are preserved. Raises ``ValueError`` if the corpus has text but no labels, since every row would be
    dropped.
    """
    model = LanguageModel.fit(docs)
    if not model.languages and not docs.filter(col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "No document has a lang label, so there is no language to keep"
        )
    return model.keep_identified(docs.select(COLUMNS), MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity of at least 0.8 on 5-word shingles).

    Rows with a null id are dropped, duplicate ids are reduced to one row, and texts without words are kept.
    """
    return NEAR_DUPLICATE_JOIN.deduplicate(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that occur in an earlier document, and drop documents left with no words.

    ``n_chars`` is recomputed. Null and duplicate ids are handled as in the previous stage, and texts that had no words
    to begin with are kept.
    """
    deduped_df = remove_repeated_passages(docs.select(COLUMNS), PASSAGE_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix. Repeated documents keep their original id.

    A null source is treated as its own source. Null and duplicate ids are handled as in the previous stage, and the id
    is the tie-breaker when ordering documents.
    """
    return TRAINING_MIX.apply(docs.select(COLUMNS))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and check that they decode back to the text.

    Null texts give null ids. Duplicate rows are preserved, and identical texts get identical token ids.
    """
    return PieceCodec(spark).with_ids(docs.select(COLUMNS)).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Reusing the ``out_dir`` of an interrupted run skips its completed stages.

    Cached stages are recomputed if the documents, a setting or the tokenizer have changed.
    """
    tokenizer_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    settings = (
        MIN_LANGUAGE_SCORE,
        NEAR_DUPLICATE_JOIN,
        PASSAGE_WORDS,
        TRAINING_MIX,
        tokenizer_bytes,
        list(dict(STAGES)),
    )
    cache_dir = resolve_output_dir(spark, out_dir, "corpus_pipeline")
    stage_cache = StageCache(
        spark, cache_dir, [input_path(sf_dir, "documents")], settings
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_cache.table(name, partial(stage, spark, docs, sf_dir))
    return docs
