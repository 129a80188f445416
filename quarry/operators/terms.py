"""Word and term counts over free text, for topic summaries of titles and comments.

Two passes, as a word cloud is usually prepared:

1. words: text split on runs of white space, stop words removed exactly
   (case-sensitive, so ``'The'`` survives when ``'the'`` is listed);
2. terms: each word lower-cased and cut into runs of a word character
   followed by word characters or apostrophes, a final ``'s`` dropped,
   numbers and (lower-cased) stop words dropped, and a plural folded into
   its singular when the singular also occurs.

Counting is one partial aggregate per term.  Plural folding joins the
vocabulary (one row per distinct term) with itself, never the occurrences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import whitespace_tokens, without_words, word_terms
from quarry.workspace import cut_lineage

# Default stop words of the first pass, as listed for the topic summaries.
STOP_WORDS = [
    "the", "of", "and", "a", "to", "in", "is", "it", "for", "on", "with", "this", "that", "you", "I",
    "my", "me", "we", "our", "they", "their", "his", "her", "was", "how", "why", "what", "so", "just", "very",
]


def words(text: Column | str, stop_words: list[str] | None = None) -> Column:
    """The words of ``text`` in order, repeats kept, stop words removed (case-sensitive)."""
    return without_words(whitespace_tokens(text), STOP_WORDS if stop_words is None else stop_words)


def term_occurrences(
    word_lists: DataFrame, words_col: str, stop_words: list[str] | None = None, by: list[str] | None = None
) -> DataFrame:
    """One row ``(*by, term)`` per term occurrence in the word arrays of ``words_col``."""
    by = by or []
    stop = [w.lower() for w in (STOP_WORDS if stop_words is None else stop_words)]
    stop_array = F.array(*[F.lit(w) for w in stop]) if stop else F.array().cast("array<string>")
    one_word = word_lists.select(*by, F.explode(words_col).alias("_word"))
    terms = one_word.select(*by, F.explode(word_terms("_word")).alias("term"))
    return terms.filter(
        (F.length("term") > 0) & ~F.col("term").rlike(r"\A\p{Nd}+\z") & ~F.array_contains(stop_array, F.col("term"))
    )


def term_counts(occurrences: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(*by, term, term_count)`` with plurals folded into a singular that also occurs in the same group."""
    by = by or []
    counts = occurrences.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("term_count"))
    singular = F.expr("substring(term, 1, length(term) - 1)")
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.length("term") > 1)
    vocab = counts.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("term").alias("_singular"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.col("_candidate") == F.col("_singular"))
    folded = (
        counts.withColumn("_candidate", F.when(plural, singular))
        .join(vocab, same, "left")
        .select(*by, F.coalesce("_singular", "term").alias("term"), "term_count")
    )
    return folded.groupBy(*by, "term").agg(F.sum("term_count").cast("long").alias("term_count"))


def top_terms(counts: DataFrame, top: int = 200) -> DataFrame:
    """The ``top`` most frequent terms (ties by term), ranked, weighted by the top count."""
    order = [F.col("term_count").desc(), F.col("term").asc()]
    ranked = counts.orderBy(*order).limit(top)
    whole = Window.partitionBy(F.lit(1))
    return ranked.select(
        "term",
        "term_count",
        (F.col("term_count") / F.max("term_count").over(whole)).alias("weight"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("term_rank"),
    )


def top_terms_per_group(counts: DataFrame, by: list[str], top: int = 200) -> DataFrame:
    """The ``top`` most frequent terms of each group, ranked and weighted within the group."""
    order = Window.partitionBy(*by).orderBy(F.col("term_count").desc(), F.col("term").asc())
    ranked = counts.withColumn("term_rank", F.row_number().over(order)).filter(F.col("term_rank") <= top)
    weight = F.col("term_count") / F.max("term_count").over(Window.partitionBy(*by))
    return ranked.select(*by, "term", "term_count", weight.alias("weight"), "term_rank")


# --------------------------------------------------------------------------- approximate counts


def approx_term_counts(occurrences: DataFrame, top: int = 200, tracked: int = 10_000) -> DataFrame:
    """``(term, term_count)`` of the ``top`` most frequent folded terms, counted too high by 3.5 in ``tracked`` occurrences at most.

    Spark's mergeable sketch of frequent items follows ``tracked`` terms in each task, so neither the shuffle nor
    memory grows with the vocabulary.  A plural is counted as its singular from the start.  The count
    belongs to the singular if that occurs at all, else to the plural.  A second sketch, of the terms as they are, tells
    which; only singulars too rare for it are looked up in the occurrences, of the ``top`` terms.
    """
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.length("term") > 1)
    stem = F.when(plural, F.expr("substring(term, 1, length(term) - 1)")).otherwise(F.col("term"))
    sketched = occurrences.select("term", stem.alias("stem")).agg(
        F.count(F.lit(1)).alias("n"), *[F.expr(f"approx_top_k_accumulate({c}, {tracked})").alias(c) for c in ("stem", "term")]
    )
    held = cut_lineage(sketched.select(
        "n", F.expr(f"approx_top_k_estimate(stem, {top})").alias("stems"), F.expr(f"approx_top_k_estimate(term, {tracked})").alias("terms")
    ))
    found = held.select(F.inline("stems")).toDF("stem", "term_count")
    singular = held.select(F.inline("terms")).toDF("term", "_n").select("term")
    unsure = found.join(singular, F.col("stem") == F.col("term"), "left_anti").select("stem")
    # A sketch that has dropped a term accounts for fewer occurrences than there are.
    dropped = held.filter(F.aggregate(F.col("terms.count"), F.lit(0).cast("long"), lambda a, b: a + b) < F.col("n"))
    if not dropped.isEmpty() and not unsure.isEmpty():
        # At most ``top`` stems, so they are broadcast.
        rare = occurrences.join(F.broadcast(unsure), F.col("term") == F.col("stem"), "left_semi").select("term").distinct()
        singular = singular.unionByName(rare)
    named = found.join(singular, F.col("stem") == F.col("term"), "left")
    return named.select(F.coalesce("term", F.concat("stem", F.lit("s"))).alias("term"), "term_count")
