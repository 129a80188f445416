"""How favourable texts are, learnt from the texts themselves.

A few words of known tone are the seeds.  Words that stand near each other much more
often than chance are linked, and tone spreads along these links from the seeds to other words, step by
step, so that words which no list holds get a tone too.  A negation before a word turns its tone
around, both while links are counted and when a text is judged.  A text's tone is the mean over its
words that have one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import whitespace_tokens, word_terms
from quarry.workspace import cut_lineage

FAVOURABLE = [
    "amazing", "awesome", "beautiful", "best", "brilliant", "enjoyed", "excellent", "fantastic",
    "good", "great", "helpful", "love", "loved", "perfect", "thanks", "wonderful",
]
HOSTILE = [
    "annoying", "awful", "bad", "boring", "disappointing", "disgusting", "garbage", "hate",
    "hated", "horrible", "stupid", "terrible", "trash", "useless", "waste", "worst",
]
NEGATIONS = ["not", "no", "never", "without", "hardly", "cannot", "neither", "nor", "nothing"]


def toned_terms(text: Column) -> Column:
    """The terms of ``text`` in order as ``(term, sign)``, without negations; -1 within two terms after one in the same clause."""
    clauses = F.split(F.translate(text, "’", "'"), r"[.,;:!?\n]+")
    negates = lambda t: t.isin(NEGATIONS) | t.endswith("n't")

    def marked(terms: Column) -> Column:
        before = lambda i: F.slice(terms, F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2)))
        return F.transform(terms, lambda t, i: F.struct(t.alias("term"), F.when(F.exists(before(i), negates), -1).otherwise(1).alias("sign")))

    # The terms of all clauses come first, so that ``marked`` gets an array, not the steps that make it.
    terms = F.transform(clauses, lambda clause: F.flatten(F.transform(whitespace_tokens(clause), word_terms)))
    return F.filter(F.flatten(F.transform(terms, marked)), lambda t: ~negates(t["term"]) & (t["term"] != ""))


def word_links(terms: DataFrame, reach: int = 5, least_count: int = 3, least_lift: float = 2.0) -> DataFrame:
    """Links ``(a, b, strength)``, both ways, between terms that stand within ``reach`` places of each other.

    ``terms`` has an array ``terms`` of :func:`toned_terms` per text.  Only pairs are linked that meet ``least_lift`` times as often as
    chance would have it, and ``least_count`` times at least.  The strength is the logarithm of that ratio, less
    for pairs seen a few times only, and negative for words that mostly meet with one of them negated.
    """

    def beside(t: Column, i: Column) -> Column:
        following = F.slice("terms", i + 2, F.lit(reach))
        return F.transform(following, lambda u: F.struct(
            F.least(t["term"], u["term"]).alias("a"), F.greatest(t["term"], u["term"]).alias("b"), (t["sign"] * u["sign"]).alias("sign")
        ))

    pairs = terms.select(F.explode(F.flatten(F.transform("terms", beside))).alias("p")).select("p.*").filter("a <> b")
    met = cut_lineage(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("sign").alias("agree")))
    both = met.unionByName(met.select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "agree"))
    places = both.groupBy("a").agg(F.sum("n").alias("m"))
    total = both.agg(F.sum("n")).scalar()
    lift = F.col("n") * total / (F.col("m") * F.col("m_b"))
    linked = both.filter(F.col("n") >= least_count).join(places, "a").join(places.select(F.col("a").alias("b"), F.col("m").alias("m_b")), "b")
    sure = F.col("n") / (F.col("n") + 1)
    return linked.filter(lift >= least_lift).select("a", "b", (F.log(lift) * sure * F.col("agree") / F.col("n")).alias("strength"))


def word_tones(links: DataFrame, favourable: list[str], hostile: list[str], steps: int = 5, kept: float = 0.8) -> DataFrame:
    """``(term, tone)``, from -1 to 1: the seeds' own, and what reaches other terms over ``steps`` links at most.

    In each step a term takes the mean tone of the terms it is linked with, by strength, times ``kept``.
    """
    spark = links.sparkSession
    seeds = spark.createDataFrame([(w, 1.0) for w in favourable] + [(w, -1.0) for w in hostile], "term string, tone double")
    links = cut_lineage(links.join(seeds, links["a"] == seeds["term"], "left_anti"))  # the seeds' tone is fixed
    strength = links.groupBy("a").agg(F.sum(F.abs("strength")).alias("all"))
    tones = seeds
    for _ in range(steps):
        given = links.join(tones, links["b"] == tones["term"]).groupBy("a").agg(F.sum(F.col("strength") * F.col("tone")).alias("given"))
        spread = given.join(strength, "a").select(F.col("a").alias("term"), (kept * F.col("given") / F.col("all")).alias("tone"))
        tones = cut_lineage(seeds.unionByName(spread))
    return tones


def text_tones(texts: DataFrame, key: list[str], tones: DataFrame) -> DataFrame:
    """``(*key, tone)`` for each text with a toned word: the mean tone of these words. ``texts`` has ``key`` and ``terms``."""
    said = texts.select(*key, F.explode("terms").alias("t")).select(*key, F.col("t.term").alias("term"), F.col("t.sign").alias("sign"))
    return said.join(tones, "term").groupBy(*key).agg(F.avg(F.col("sign") * F.col("tone")).alias("tone"))
