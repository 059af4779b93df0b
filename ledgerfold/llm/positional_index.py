"""A positional inverted index with phrase and proximity search, using only built-in Spark functions."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
)

from ledgerfold.llm.corpus import select_id_and_text, deduplicate_by_id
from ledgerfold.llm.key_filter import possibly_in
from ledgerfold.operators.joins import join_lookup
from ledgerfold.sources.scratch import materialize
from ledgerfold.sources.stored import BatchTable

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Separators are listed individually because
# Java's regex engine tests single characters with one lookup, but tests ranges sequentially.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_POSTING_SCHEMA = "term_key INT, term STRING, doc_id BIGINT, position INT"
# Phrases are broadcast if the size of their terms, plus this overhead per term, is within the broadcast threshold.
_BYTES_PER_TERM = 64
BROADCAST_BYTES = 64 * 2**20


def split_words(text: Column) -> Column:
    """Split a text into words, preserving case."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Lowercase only A-Z in a word. ``lower`` is much faster, but would also change non-ASCII letters."""
    is_ascii = octet_length(word) == length(word)
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return (
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), ascii_lowercased)
        .otherwise(word)
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings: the ``term``, ``doc_id`` and zero-based ``position`` of every word in a corpus.

    The index is partitioned by document, so building it needs no shuffle, and even the most frequent term's posting
    list is spread across all files. Each file is sorted by ``term_key``, a term hash used as the lookup key; the terms
    themselves are compared last. A document with no words has one posting with a null term.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Write an index of ``docs`` to the directory ``path``, dropping null ids and deduplicating by id."""
        words = deduplicate_by_id(select_id_and_text(docs)).select(
            "doc_id",
            posexplode_outer(split_words(col("text"))).alias("position", "word"),
        )
        postings = words.select(
            term_of(col("word")).alias("term"), "doc_id", "position"
        )
        BatchTable(docs.sparkSession, path, _POSTING_SCHEMA).append(
            _with_term_key(postings).sortWithinPartitions("term_key")
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load the latest index built at ``path``."""
        return cls(BatchTable(spark, path, _POSTING_SCHEMA).read_latest())

    def lengths(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every document."""
        return self.postings.groupBy("doc_id").agg(count("position").alias("n_words"))

    def find(
        self, phrases: DataFrame, slop: int = 0, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``phrase_id``, ``doc_id``, ``first_word``, ``n_words`` and ``distance`` for every phrase match.

        ``phrases`` must have a unique ``phrase_id`` and a non-empty ``terms`` array. Each posting of a phrase's rarest
        term gives a candidate start position. Candidates are intersected with the postings of the second rarest term
        first, and only the remaining ones are checked against the longer posting lists of the other terms.

        With ``slop``, a term may be up to that many words from its expected position relative to the rarest term, and
        the nearest occurrence is used. ``distance`` is the sum of those displacements, so 0 means an exact match.
        """
        if slop < 0:
            raise ValueError("slop can't be negative")
        terms = materialize(
            _with_term_key(
                phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
            )
        )
        estimated_bytes = (
            terms.agg(F.sum(octet_length("term") + _BYTES_PER_TERM)).first()[0] or 0
        )

        def join_terms(
            df: DataFrame, terms_df: DataFrame, key: str, how: str = "inner"
        ) -> DataFrame:
            if estimated_bytes <= broadcast_bytes:
                return df.join(broadcast(terms_df), key, how)
            return join_lookup(df, terms_df, [key], how)

        def filter_postings(
            terms_df: DataFrame, postings: DataFrame = self.postings
        ) -> DataFrame:
            return join_terms(
                postings, terms_df.select("term_key").distinct(), "term_key", "semi"
            )

        def build_probes(starts: DataFrame, terms_df: DataFrame) -> DataFrame:
            shifted = join_terms(starts, terms_df, "phrase_id").selectExpr(
                "*", f"explode(sequence({-slop}, {slop})) shift"
            )
            return shifted.withColumn("position", expr("origin + offset + shift"))

        frequencies = filter_postings(terms).groupBy("term_key").count()
        ranked = _with_term_key(
            materialize(_rank_terms(join_terms(terms, frequencies, "term_key", "left")))
        )
        rarest = ranked.filter("rank = 0")
        second_rarest = ranked.filter("rank = least(1, n_terms - 1)")
        match_keys = ["phrase_id", "doc_id", "origin"]
        position_keys = ["doc_id", "position"]
        anchors = join_terms(self.postings, rarest, "term_key").withColumn(
            "origin", expr("position - offset")
        )
        pair_matches = build_probes(anchors.select(*match_keys), second_rarest).join(
            filter_postings(second_rarest), [*position_keys, "term_key"], "semi"
        )
        # Overlapping phrases probe the same positions, which are deduplicated before a shuffle if they share a partition.
        candidates = materialize(
            pair_matches.select(*match_keys).repartition("doc_id").distinct()
        )
        probes = build_probes(candidates, ranked)

        # There are far fewer documents than positions, so the doc_id filter is faster to probe and saturates much later.
        candidate_postings = possibly_in(
            self.postings, candidates.select("doc_id").distinct(), ["doc_id"]
        )
        term_matches = probes.join(
            possibly_in(
                filter_postings(ranked, candidate_postings), probes, position_keys
            ),
            [*position_keys, "term"],
            "semi",
        )
        grouped_matches = term_matches.repartition(*match_keys).groupBy(
            *match_keys, "n_terms", "offset"
        )
        nearest = grouped_matches.agg(
            expr("min_by(shift, 2 * abs(shift) + IF(shift > 0, 1, 0)) AS shift")
        )
        occurrences = nearest.groupBy(*match_keys, "n_terms").agg(
            expr("count(*) = n_terms AS is_whole"),
            expr("CAST(origin + min(offset + shift) AS BIGINT) AS first_word"),
            expr(
                "CAST(max(offset + shift) - min(offset + shift) + 1 AS BIGINT) AS n_words"
            ),
            expr("sum(abs(shift)) AS distance"),
        )
        return occurrences.filter("is_whole").select(
            "phrase_id", "doc_id", "first_word", "n_words", "distance"
        )


def _with_term_key(df: DataFrame) -> DataFrame:
    return df.withColumn("term_key", F.hash("term"))


def _rank_terms(term_counts: DataFrame) -> DataFrame:
    """Rank each phrase's terms by ascending frequency, dropping phrases with a term that is not in the corpus."""
    entry = struct(coalesce("count", lit(0)).alias("count"), "offset", "term")
    phrases = term_counts.groupBy("phrase_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    ranked = phrases.filter("entries[0].count > 0").select(
        "*", posexplode("entries").alias("rank", "entry")
    )
    return ranked.selectExpr(
        "phrase_id", "size(entries) AS n_terms", "rank", "entry.offset", "entry.term"
    )
