"""Document language identification using a byte-level convolutional network."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from nightledger.llm.byte_cnn import ByteNetwork, split_into_windows
from nightledger.llm.workspace import make_text_udf
from nightledger.scaling import join_lookup

UNDETERMINED = "und"

# Convolution filter widths in bytes, with 16 filters per width.
_FILTER_WIDTHS = (2, 3, 4, 5) * 16


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def sample_training_data(
    labeled_docs: DataFrame, max_documents: int, excerpt_chars: int, seed: int
) -> DataFrame:
    """Sample up to ``max_documents`` excerpts as ``lang`` and ``text``, stratified evenly by language.

    Documents and excerpt offsets are selected by a hash of the text, so the sample is independent of partitioning.
    Duplicate texts count once.
    """
    valid_docs = labeled_docs.select("lang", "text").filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    )
    text_hash = xxhash64("text", lit(seed))
    language_counts = valid_docs.groupBy("lang").agg(
        approx_count_distinct(text_hash).alias("n_texts")
    )
    quota = ceil(max_documents / count("*").over(Window.partitionBy()))
    sampled = join_lookup(
        valid_docs,
        language_counts.withColumn("quota", quota),
        ["lang"],
        "inner",
        salt_by=["text"],
    )
    sampled = sampled.withColumn(
        "draw", shiftrightunsigned(text_hash, 11) / 2**53 * col("n_texts")
    ).filter("draw < quota")
    start = 1 + pmod(text_hash, greatest(length("text") - excerpt_chars + 1, lit(1)))
    excerpts = sampled.select(
        "lang",
        substring("text", start.cast("int"), excerpt_chars).alias("text"),
        "draw",
    )
    excerpts = excerpts.filter(_has_letter(col("text"))).distinct()
    return excerpts.orderBy("draw", "lang").limit(max_documents).drop("draw")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, consisting of a trained network and its language labels.

    Text of any length is split into fixed-length windows, whose probabilities are averaged, weighted by letter
    count. Text that is null or has no letters is labeled ``und`` with score 0, as is all text if the training set was
    empty. Ties go to the language that sorts first. Rows are classified independently, so duplicates are preserved,
    other columns do not affect the prediction, and empty input yields empty output.
    """

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        labeled_docs: DataFrame,
        max_documents: int = 8000,
        excerpt_chars: int = 1500,
        steps: int = 800,
        seed: int = 0,
    ) -> Self:
        """Train on a bounded sample of ``text`` and ``lang``, skipping rows that are missing either.

        Args:
            labeled_docs: Training documents.
            max_documents: Maximum number of documents to sample.
            excerpt_chars: Maximum number of characters taken from each document, at a random offset.
            steps: Number of gradient descent steps. Each batch samples equally from every language.
            seed: Random seed for sampling, weight initialization and batch selection.
        """
        sample = sample_training_data(
            labeled_docs, max_documents, excerpt_chars, seed
        ).toArrow()
        if not len(sample):
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, row_indices, weights = split_into_windows(
            sample["text"].combine_chunks()
        )
        labels = labels[row_indices]
        weights = weights / np.bincount(labels, weights)[labels]
        return cls(
            tuple(languages),
            ByteNetwork.train(windows, weights, labels, _FILTER_WIDTHS, steps, seed),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` (0 to 1), replacing any existing columns with those names."""
        prediction = self._verdict(docs)
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to documents whose language is identified with a score of at least ``min_score``. Adds no columns."""
        prediction = self._verdict(docs)
        return docs.filter(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )

    def _verdict(self, docs: DataFrame) -> Column:
        classify_udf = make_text_udf(
            docs.sparkSession, self._classify, "lang_pred string, score double"
        )
        return classify_udf(when(_has_letter(docs["text"]), docs["text"]))

    def _classify(self, texts: pa.Array) -> pa.Array:
        class_scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            windows, row_indices, weights = split_into_windows(texts)
            np.add.at(
                class_scores[:, 1:],
                row_indices,
                self.network.predict(windows) * weights[:, None],
            )
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            class_scores.argmax(axis=1)
        )
        scores = class_scores.max(axis=1) / class_scores.sum(axis=1).clip(min=1e-9)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )
