"""Word spans, represented as rows of ``doc_id``, ``first_word`` and ``n_words``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Spans are first deduplicated by start position, which bounds each window partition by the document's word count.
    """
    longest_df = spans_df.groupBy("doc_id", "first_word").agg(
        F.max(expr("first_word + n_words")).alias("end_word")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("first_word")
    prev_max_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = prev_max_end.isNull() | (col("first_word") > prev_max_end)
    flagged_df = longest_df.withColumn("opens", when(is_new_span, col("first_word")))
    filled_df = flagged_df.withColumn("first_word", F.max("opens").over(doc_window))
    return filled_df.groupBy("doc_id", "first_word").agg(
        (F.max("end_word") - col("first_word")).alias("n_words")
    )
