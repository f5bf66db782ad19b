"""Token counts: an exact histogram of encoded lengths, from which every context limit is answered."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.encoding import word_encoder
from tessera.llm.slices import as_bytes, map_slices


def document_lengths(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of each whole text; a null text has none."""

    def work(part: pa.RecordBatch) -> list:
        encoder = word_encoder(tokenizer)
        return [part["doc_id"], pa.array([len(encoder.encode(t)) // 4 for t in as_bytes(part["text"])], pa.int64())]

    return map_slices(documents.select("doc_id", "text"), "text", work, "doc_id long, n_tokens long")


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """What each context limit that is some document's length keeps of the corpus.

    Returns ``context_limit``, ``documents`` (of that length), ``documents_longer``,
    ``share_within`` (of documents no longer: the limit is that quantile of the lengths),
    ``tokens_within`` (of these documents) and ``tokens_truncated`` (of all documents, each
    cut to the limit).  Between two limits, documents_longer is that of the lower one and
    tokens_truncated grows by it for each token, so any other limit follows exactly.

    The sums run over one row for each distinct length, not for each document.
    """
    counts = document_lengths(documents, tokenizer).groupBy("n_tokens").agg(F.count("*").alias("documents"))
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    within = F.sum("documents").over(up_to)
    longer = F.sum("documents").over(Window.partitionBy()) - within
    tokens = F.sum(F.col("documents") * F.col("n_tokens")).over(up_to)
    return counts.select(
        F.col("n_tokens").alias("context_limit"), "documents", longer.alias("documents_longer"),
        (within / (within + longer)).alias("share_within"), tokens.alias("tokens_within"),
        (tokens + longer * F.col("n_tokens")).alias("tokens_truncated"))
