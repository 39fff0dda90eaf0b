"""Full-text search in stored wiki articles, ranked with BM25.

An inverted index holds, per site and word, the articles with that word.  A
query first collects the articles that hold one of its rare words, and those in
which one of its common words weighs most.  Only these are looked up for its common
words.  An article that holds just one word of a query is among the best only if that
word weighs most in it, so one common word never needs all its articles.  With several,
the articles found are the best if the last of them beats what common words alone can
give; the few queries where it does not are answered from all their words.

Articles and queries are numbered, so that the many pairs of both are small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import extractors as ex
from shelfwise.functions.columns import site_name
from shelfwise.operators import extract as X
from shelfwise.sources.storage import checkpoint

#: BM25: weight of repeated words, and of the length of the text.
K1, B = 1.2, 0.75
#: Unicode letters, marks and numbers make up words.
WORD = r"[\p{L}\p{M}\p{N}]+"
#: Scores are compared after rounding to this many decimals.
SCORE_DECIMALS = 6


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def article_words(pages: DataFrame) -> DataFrame:
    """(site, page_url, page_name, words) of the current copy of every article."""
    current = X.latest_pages(pages).withColumn("http_status", F.lit(X.OK_STATUS))
    articles = X.wiki_pages(current).where(F.col("html").contains("page-header__title"))
    texts = X.records(X.run_extractor(articles, ex.article_text,
                                      [("page_name", T.StringType()), ("text", T.StringType())]))
    return texts.select(site_name(F.col("url")).alias("site"), F.col("url").alias("page_url"), "page_name",
                        words(F.col("text")).alias("words"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number per article in ``doc``, stored so that the numbers stay."""
    return checkpoint(docs.withColumn("doc", F.monotonically_increasing_id()))


def word_index(docs: DataFrame) -> DataFrame:
    """(site, word, doc, weight, n, peak): what each word of an article adds to its
    score, in how many articles of the site the word is, and what it can add at most."""
    sites = docs.groupBy("site").agg(F.count(F.lit(1)).alias("docs"), F.avg(F.size("words")).alias("mean_words"))
    counts = (docs.select("site", "doc", F.size("words").alias("n_words"), F.explode("words").alias("word"))
              .groupBy("site", "doc", "n_words", "word").agg(F.count(F.lit(1)).alias("f")))
    held = checkpoint(counts.groupBy("site", "word").agg(F.count(F.lit(1)).alias("n")).join(sites, "site").select(
        "site", "word", "n", "mean_words", F.log(1 + (F.col("docs") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf")))
    damped = F.col("f") + K1 * (1 - B + B * F.col("n_words") / F.col("mean_words"))
    return counts.join(held, ["site", "word"]).select(
        "site", "word", "doc", (F.col("idf") * (K1 + 1) * F.col("f") / damped).alias("weight"), "n",
        (F.col("idf") * (K1 + 1)).alias("peak"))


def _highest(rows: DataFrame, group: list[str], value: str, top: int) -> DataFrame:
    """The ``top`` rows of each group by rounded ``value``, and those equal to the last."""
    order = Window.partitionBy(*group).orderBy(F.round(value, SCORE_DECIMALS).desc())
    return rows.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top).drop("rank")


def _best(weights: DataFrame, top: int) -> DataFrame:
    """(ask, doc, score): the best articles of each query, from the weights of its words."""
    # Dealt by query once, for the sums and for the choice.
    scores = weights.select("ask", "doc", "weight").repartition("ask").groupBy("ask", "doc").agg(
        F.sum("weight").alias("score"))
    return _highest(scores, ["ask"], "score", top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, common_docs: int = 1000) -> DataFrame:
    """(site, query, rank, page_url, score): the ``top`` articles for each ``queries(site,
    query)``, among the articles ``docs(site, page_url, words)`` of its site.

    The score is the BM25 sum over the query's distinct words, so their order, case and
    repeats do not matter, and queries with the same words are answered once.  Equal
    scores are ordered by URL.  ``common_docs`` is the number of articles above which a
    word counts as common, unless it is its query's rarest; it changes the work, not the
    result.  ``docs`` may come from ``numbered``."""
    if "doc" not in docs.columns:
        docs = numbered(docs)
    asked = queries.distinct().withColumn("terms", F.array_sort(F.array_distinct(words(F.col("query")))))
    sets = checkpoint(asked.select("site", "terms").distinct().withColumn("ask", F.monotonically_increasing_id()))
    terms = sets.select("site", "ask", F.explode("terms").alias("word"))
    index = checkpoint(word_index(docs).join(terms.select("site", "word").distinct(), ["site", "word"], "left_semi"))
    stats = index.select("site", "word", "n", "peak").distinct()
    by_count = Window.partitionBy("ask").orderBy("n", "word")
    terms = checkpoint(terms.join(stats, ["site", "word"])
                       .withColumn("common", (F.col("n") > common_docs) & (F.row_number().over(by_count) > 1))
                       .withColumn("n_common", F.count_if("common").over(Window.partitionBy("ask"))))

    postings = index.select("site", "word", "doc", "weight")
    rare, common = terms.where(~F.col("common")), terms.where("common").select("site", "ask", "word", "peak", "n_common")
    found = rare.join(postings, ["site", "word"])
    heavy = _highest(postings.join(common.select("site", "word").distinct(), ["site", "word"], "left_semi"),
                     ["site", "word"], "weight", top)
    tried = (found.where("n_common > 0").select("site", "ask", "doc")
             .union(common.join(heavy, ["site", "word"]).select("site", "ask", "doc")).distinct())
    added = tried.join(common.select("ask", "word"), "ask").join(postings, ["site", "word", "doc"])
    weight = ["ask", "doc", "weight"]
    first = checkpoint(_best(found.select(weight).union(added.select(weight)), top))

    # What an article can reach that has several common words and no rare one.
    limit = common.where("n_common > 1").groupBy("ask").agg(F.sum("peak").alias("limit"))
    last = first.groupBy("ask").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("last")).where(F.col("n") >= top)
    margin = 2 * 10.0 ** -SCORE_DECIMALS
    open_sets = checkpoint(limit.join(last, "ask", "left")
                           .where(F.col("last").isNull() | (F.col("last") <= F.col("limit") + margin)).select("ask"))
    again = _best(terms.join(open_sets, "ask", "left_semi").join(postings, ["site", "word"]), top)
    order = Window.partitionBy("ask").orderBy(F.round("score", SCORE_DECIMALS).desc(), "page_url")
    best = (first.join(open_sets, "ask", "left_anti").unionByName(again).join(docs.select("doc", "page_url"), "doc")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return asked.join(sets.join(best, "ask"), ["site", "terms"]).select(
        "site", "query", F.col("rank").cast("int").alias("rank"), "page_url", "score")


def site_search(pages: DataFrame, top: int = 10) -> DataFrame:
    """For every article title of a site, the ``top`` articles of that site that match it best."""
    docs = numbered(article_words(pages))
    return search(docs, docs.select("site", F.col("page_name").alias("query")), top)
