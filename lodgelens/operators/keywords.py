"""TF-IDF keywords of listing descriptions and of neighbourhoods.

A document is one listing id's normalised description, split at single
spaces with empty pieces dropped.  ``tf`` is a term's share of the document's
tokens; ``idf`` is plainly N / df (no logarithm, no smoothing), N being the
number of distinct listing ids and df the number of listing rows whose
description holds the term.  Weights are computed in doubles as
``(n / tokens) * (N / df)``.

Plan: document frequencies are one explode of distinct tokens per row and
one aggregation (combined map-side, so common words do not make a hot
task); N is a scalar subquery, not a cross join.  Term counts per document
reuse the partitioning by id of the document step, and meet the members of
neighbourhoods in merge joins: texts unfold to far more words than the planner
expects, and it would send them all to every task.  Document frequencies are
broadcast while the vocabulary is small.  A larger one is joined by term, which
would send a word found in most documents to one task; the document frequency
bounds a term's rows on the other side, so terms above the split threshold are
spread over several tasks.  Top 100 per document uses a window with a literal limit, which Spark cuts per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.cleaning import description_tokens, normalized_description
from lodgelens.functions.ranking import ranked
from lodgelens.functions.skew import join_spreading_hot_keys
from lodgelens.operators.neighbourhoods import assignment_sql
from lodgelens.operators.prepare import NORMALIZED_DESCRIPTIONS_SQL
from lodgelens.session import saved

TOP_TERMS = 100
# Most terms whose document frequencies may be broadcast to every task.
BROADCAST_TERM_LIMIT = 200_000


def documents(listings: DataFrame) -> DataFrame:
    """One document per distinct listing id: id and tokens of the smallest
    (by code point) normalised description among its rows."""
    per_id = listings.groupBy("id").agg(F.min(normalized_description("description")).alias("text"))
    return per_id.select("id", description_tokens("text").alias("tokens"))


def term_frequencies(docs: DataFrame, key: str = "id") -> DataFrame:
    """key, term, n (occurrences) and tf = n / tokens of the document.

    Documents without tokens give no rows.
    """
    exploded = docs.select(key, F.size("tokens").alias("tokens_in_doc"), F.explode("tokens").alias("term"))
    counts = exploded.groupBy(key, "tokens_in_doc", "term").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(key, "term", "n", (F.col("n") / F.col("tokens_in_doc")).alias("tf"))


def document_frequencies(listings: DataFrame) -> DataFrame:
    """term, df (listing rows holding the term at least once, repeats
    counting each time) and idf = N / df over distinct listing ids."""
    corpus_size = listings.select(F.count_distinct("id")).scalar()
    terms = listings.select(
        F.explode(F.array_distinct(description_tokens(normalized_description("description")))).alias("term")
    )
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return counts.select("term", "df", (corpus_size.cast("double") / F.col("df")).alias("idf"))


def saved_frequencies(listings: DataFrame) -> DataFrame:
    """Document frequencies written once, for jobs that use them several times."""
    return saved(document_frequencies(listings), "document-frequencies")


def _weights(tf: DataFrame, dfs: DataFrame, key: str) -> DataFrame:
    if dfs.count() <= BROADCAST_TERM_LIMIT:
        joined = tf.join(F.broadcast(dfs.select("term", "idf")), "term")
    else:
        # df counts rows holding the term, an upper bound on the term's rows of
        # ``tf`` (one per document or pool), so it picks the terms to split.
        joined = join_spreading_hot_keys(
            tf, dfs.select("term", "idf"), "term", key_rows=dfs.select("term", "df"), method="merge")
    return joined.select(key, "term", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def _top_terms(weights: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("tf_idf").desc(), F.col("term").asc()]
    return ranked(weights, [key], order, k).select(key, F.col("rank").cast("int"), "term", "tf_idf")


def listing_keywords(listings: DataFrame, listing_ids: DataFrame | None = None, k: int = TOP_TERMS,
                     frequencies: DataFrame | None = None) -> DataFrame:
    """The ``k`` highest-weighted terms of every listing (or of the ids in
    ``listing_ids``, a one-column ``id`` frame), ties by term ascending.
    ``frequencies`` are those of ``saved_frequencies``, if they exist already."""
    docs = documents(listings)
    if listing_ids is not None:
        docs = docs.join(listing_ids.select("id").distinct().hint("merge"), "id", "left_semi")
    tf = term_frequencies(docs)
    return _top_terms(_weights(tf, frequencies or saved_frequencies(listings), "id"), "id", k)


def neighbourhood_members(assignments: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Distinct (id, neighbourhood) memberships; '' is no neighbourhood."""
    members = assignments.where(F.col("neighbourhood") != "").select("id", "neighbourhood").distinct()
    if names is not None:
        members = members.join(names.select("neighbourhood").distinct(), "neighbourhood", "left_semi")
    return members


def neighbourhood_keywords(
    listings: DataFrame,
    assignments: DataFrame,
    names: DataFrame | None = None,
    k: int = TOP_TERMS,
    mode: str = "all",
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` highest-weighted terms of every neighbourhood.

    ``mode='all'`` pools, once per distinct member id, the tokens of all its
    member listings: tf = occurrences in the pool / tokens in the pool.
    ``mode='first'`` uses only the document of the lowest member id.  idf is
    always the whole corpus's.  Names are grouped across cities.
    """
    if mode not in ("all", "first"):
        raise ValueError(f"unknown mode {mode!r}")
    members = neighbourhood_members(assignments, names)
    if mode == "first":
        members = members.groupBy("neighbourhood").agg(F.min("id").alias("id"))
    docs = documents(listings).join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    tf = term_frequencies(docs)
    if mode == "first":
        pooled = tf.join(members.hint("merge"), "id").select("neighbourhood", "term", "tf")
    else:
        in_pool = tf.join(members.hint("merge"), "id")
        counts = in_pool.groupBy("neighbourhood", "term").agg(F.sum("n").alias("n"))
        sizes = (
            docs.select("id", F.size("tokens").alias("tokens_in_doc"))
            .join(members.hint("merge"), "id")
            .groupBy("neighbourhood")
            .agg(F.sum("tokens_in_doc").alias("pool_tokens"))
        )
        # One row for each neighbourhood.
        pooled = counts.join(F.broadcast(sizes), "neighbourhood").select(
            "neighbourhood", "term", (F.col("n") / F.col("pool_tokens")).alias("tf")
        )
    return _top_terms(_weights(pooled, frequencies or saved_frequencies(listings), "neighbourhood"), "neighbourhood", k)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) used by the tests to check the operators above.

_DOCS_SQL = (
    f"WITH normalized AS ({NORMALIZED_DESCRIPTIONS_SQL}), "
    "docs AS (SELECT id, list_filter(string_split(min(description), ' '), lambda t: t <> '') AS tokens "
    "FROM normalized GROUP BY id), "
    "tf AS (SELECT id, term, count(*) AS n, count(*)::DOUBLE / any_value(len(tokens)) AS tf FROM "
    "(SELECT id, tokens, unnest(tokens) AS term FROM docs) GROUP BY id, term), "
    "dfs AS (SELECT term, count(*) AS df, (SELECT count(DISTINCT id) FROM listings)::DOUBLE / count(*) AS idf "
    "FROM (SELECT unnest(list_distinct(list_filter(string_split(description, ' '), lambda t: t <> ''))) AS term "
    "FROM normalized) GROUP BY term) "
)
TERM_FREQUENCIES_SQL = _DOCS_SQL + "SELECT id, term, n, tf FROM tf"
DOCUMENT_FREQUENCIES_SQL = _DOCS_SQL + "SELECT term, df, idf FROM dfs"
DOCUMENT_COUNTS_SQL = _DOCS_SQL + "SELECT term, df FROM dfs"
LISTING_KEYWORDS_SQL = _DOCS_SQL + (
    "SELECT id, rank, term, tf_idf FROM (SELECT id, term, tf * idf AS tf_idf, row_number() OVER ("
    "PARTITION BY id ORDER BY tf * idf DESC, term ASC) AS rank FROM tf JOIN dfs USING (term)) WHERE rank <= 100"
)


def _neighbourhood_keywords_sql(assignment_sql: str, first: bool) -> str:
    members = (
        "members AS (SELECT neighbourhood, min(id) AS id FROM assigned WHERE neighbourhood <> '' "
        "GROUP BY neighbourhood), "
        if first else
        "members AS (SELECT DISTINCT id, neighbourhood FROM assigned WHERE neighbourhood <> ''), "
    )
    pooled = (
        "pooled AS (SELECT m.neighbourhood, t.term, t.tf FROM members m JOIN tf t ON t.id = m.id) "
        if first else
        "pooled AS (SELECT c.neighbourhood, c.term, c.n::DOUBLE / s.pool_tokens AS tf FROM "
        "(SELECT m.neighbourhood, t.term, sum(t.n) AS n FROM members m JOIN tf t ON t.id = m.id "
        "GROUP BY m.neighbourhood, t.term) c JOIN (SELECT m.neighbourhood, sum(len(d.tokens)) AS pool_tokens "
        "FROM members m JOIN docs d ON d.id = m.id GROUP BY m.neighbourhood) s USING (neighbourhood)) "
    )
    body = _DOCS_SQL.replace("WITH normalized AS", ", normalized AS", 1)
    return (
        assignment_sql + body + ", " + members + pooled +
        "SELECT neighbourhood, rank, term, tf_idf FROM (SELECT neighbourhood, term, tf * idf AS tf_idf, "
        "row_number() OVER (PARTITION BY neighbourhood ORDER BY tf * idf DESC, term ASC) AS rank "
        "FROM pooled JOIN dfs USING (term)) WHERE rank <= 100"
    )


NEIGHBOURHOOD_KEYWORDS_SQL = _neighbourhood_keywords_sql(assignment_sql(False), first=False)
NEIGHBOURHOOD_KEYWORDS_FIRST_SQL = _neighbourhood_keywords_sql(assignment_sql(False), first=True)
