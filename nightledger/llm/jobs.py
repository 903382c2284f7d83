"""Jobs that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from nightledger.folders import resolve_output_dir
from nightledger.llm import warc
from nightledger.llm.chat import turns_to_events, format_chat_log
from nightledger.llm.embedding_dedup import EmbeddingDedup
from nightledger.llm.fingerprints import Chunker
from nightledger.llm.html_extraction import extract_main_text
from nightledger.llm.jaccard_join import JaccardJoin
from nightledger.llm.language_id import LanguageModel
from nightledger.llm.lexical_search import LexicalSearch
from nightledger.llm.merkle import Manifest
from nightledger.llm.mixing import Mixture
from nightledger.llm.sentence_pieces import PieceCodec
from nightledger.llm.substring_dedup import remove_repeated_passages
from nightledger.llm.token_store import TokenStore
from nightledger.sources.tables import input_path

TRAINING_MIX = Mixture(weights=(5, 2, 1), budget=1.5, max_repeats=2)
EOD_TOKEN_ID = 1


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``embeddings``, ``pages``, ``conversations`` or ``benchmark``."""
    return spark.read.parquet(input_path(data_dir, table))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbors with cosine similarity of at least 0.95, and its connected component."""
    return EmbeddingDedup().groups(read_corpus(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    return TRAINING_MIX.plan(read_corpus(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed from each document as 13-grams seen in earlier ones, with a digest of the rest."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 4-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(shingle_words=4, threshold=0.85).groups(
        read_corpus(spark, data_dir, "documents")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new directory, then read them back and return an index.

    Duplicates are stored as revisit records. The job fails if the read and written record counts differ.
    """
    archive_dir = resolve_output_dir(spark, out_dir, "archives")
    files = warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    index = warc.index_pages(warc.read_archives(spark, archive_dir))
    if (n_read := index.count()) != (
        n_written := files.agg(F.sum("n_records")).first()[0] or 0
    ):
        raise OSError(
            f"{n_written} records were written to {archive_dir}, but {n_read} were read back"
        )
    return index


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as marked-up text, with the spans used to compute the training loss."""
    return format_chat_log(
        turns_to_events(read_corpus(spark, data_dir, "conversations"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint of each document."""
    return (
        Chunker()
        .with_fingerprints(read_corpus(spark, data_dir, "documents"))
        .select("doc_id", "fingerprint")
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to the original text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return PieceCodec(spark, model_file).with_ids(docs).drop("text")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token ids to binary files in a new directory, then read them back and list documents with checksums."""
    docs = read_corpus(spark, data_dir, "documents")
    store_dir = resolve_output_dir(spark, out_dir, "tokens")
    stored_docs = TokenStore.write(
        docs, store_dir, EOD_TOKEN_ID, tokenizer_file
    ).documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, *, search: LexicalSearch = LexicalSearch()
) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25."""
    return search.rank(
        read_corpus(spark, data_dir, "benchmark"),
        read_corpus(spark, data_dir, "documents"),
    )


def document_proofs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the corpus and return an inclusion proof for each document."""
    return Manifest.build(
        read_corpus(spark, data_dir, "documents"),
        resolve_output_dir(spark, out_dir, "manifest"),
    ).proofs()
