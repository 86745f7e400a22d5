"""The title catalog: typing, the selectable subset, the pick list and label lookups.

The catalog is a dimension (one row per title), far smaller than the ratings, so joins against it
are broadcast by adaptive execution from measured sizes rather than by a fixed hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.labels import catalog_year, format_label
from ratingscope.functions.links import DEFAULT_SEARCH_BASE, search_link
from ratingscope.operators.ranking import consecutive_rank
from ratingscope.operators.ratings import distinct_items

#: The labels that hold one n-gram are searched in so many shares.
GRAM_SHARES = 8


def catalog_from_table(film_titles: DataFrame) -> DataFrame:
    """Type a catalog table of ``item_id, year (text), title``: real null years and labels."""
    year = catalog_year("year")
    return film_titles.select(
        F.col("item_id").try_cast("int").alias("item"),
        year.alias("year"),
        F.col("title"),
        format_label(F.col("title"), year).alias("label"))


def rated_titles(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog rows of items with at least one rating: the selectable titles.

    The ratings are reduced to their distinct items first (map-side), so the semi join sees one
    row per item instead of one per rating, and the hot item costs nothing extra.
    """
    return catalog.join(distinct_items(ratings), "item", "left_semi")


def title_listing(selectable: DataFrame) -> DataFrame:
    """Pick-list order: unknown years first, newest year next, then title and item.

    Strings compare by UTF-8 bytes, which is code point order.
    """
    order = [F.col("year").desc_nulls_first(), F.col("title").asc(), F.col("item").asc()]
    return consecutive_rank(selectable.select("item", "year", "title", "label"), order,
                            "position").select("position", "item", "label")


def resolve_labels(selectable: DataFrame) -> DataFrame:
    """One item per label: the smallest, with how many selectable items share the label."""
    return selectable.groupBy("label").agg(F.min("item").alias("item"),
                                           F.count(F.lit(1)).alias("n_items"))


def resolve_items(requests: DataFrame, selectable: DataFrame, on: str = "label") -> DataFrame:
    """Item ids for the ``requested`` column of ``requests``.

    ``on="label"`` maps each requested label to the smallest selectable item carrying it;
    ``on="title"`` returns every selectable item whose title equals the request (remakes and
    re-releases included).  Requests with no match give no row.
    """
    if on == "label":
        items = resolve_labels(selectable).select(F.col("label").alias("requested"), "item")
    elif on == "title":
        items = selectable.select(F.col("title").alias("requested"), "item")
    else:
        raise ValueError("on must be 'label' or 'title'")
    return requests.join(items, "requested")


def shared_labels(catalog: DataFrame) -> DataFrame:
    """Labels carried by two or more items, with their ids in ascending order."""
    return (catalog.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sort_array(F.collect_list("item")).alias("items"))
            .where(F.col("n_items") >= 2))


def build_search_links(catalog: DataFrame, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """The fallback web-search link of every distinct label."""
    return (catalog.select("label").distinct()
            .select("label", search_link("label", base).alias("search_url")))


def uncached_labels(selectable: DataFrame, details: DataFrame, ratings: DataFrame) -> DataFrame:
    """Selectable labels with no cache entry, and how many items and ratings they stand for.

    Ratings are counted per item before the join, so the join carries one row per item.
    """
    missing = selectable.select("item", "label").join(
        details.select("label").distinct(), "label", "left_anti")
    per_item = ratings.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return (missing.join(per_item, "item", "left")
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings")))


def folded(text: str) -> F.Column:
    """Lower case in which a letter has one form wherever it stands: a final sigma is a sigma."""
    return F.translate(F.lower(text), "ς", "σ")


def search_titles(searches: DataFrame, listing: DataFrame, min_length: int = 2,
                  gram: int = 3) -> DataFrame:
    """Selectable labels containing each typed term, ignoring case.

    A substring match has no join key, and comparing every term with every label would be a
    cross product.  Instead the labels are indexed by their character n-grams: a term can only
    match labels holding its rarest n-gram, so each distinct term is joined on that one n-gram
    and the candidates are then checked with ``contains``.  Terms shorter than the n-gram use
    their whole text as the key against an index of that length.  Matching is done once per
    distinct lower-cased term, which carries its searches along.
    """
    # The minimum length applies to the term as typed.
    typed = searches.where(F.char_length("term") >= min_length)
    # The searches travel with their term, as there may be far more matches than searches and labels together.
    terms = typed.groupBy(folded("term").alias("_term")).agg(F.collect_list(F.struct("search_id")).alias("_searches"))
    return (_term_matches(terms, listing, min_length, gram)
            .select("label", "position", F.inline("_searches")).select("search_id", "label", "position"))


def _term_matches(terms: DataFrame, listing: DataFrame, min_length: int = 2,
                  gram: int = 3) -> DataFrame:
    """The distinct lower-cased ``_term`` rows of ``terms``, once for each ``label`` (and its ``position``) holding the
    term.  Matches are not shuffled; those of one n-gram are found by several tasks."""
    labels = listing.groupBy("label").agg(F.min("position").alias("position"))
    labels = labels.withColumn("_low", folded("label"))

    def grams(text: str, k: F.Column | int) -> F.Column:
        # Every distinct k-character substring of text.
        k = F.lit(k) if isinstance(k, int) else k
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - k + 1, F.lit(1)))
        return F.explode(F.array_distinct(F.transform(starts, lambda at: F.substring(F.col(text), at, k))))

    label_grams = None
    for k in range(min_length, gram + 1):
        g = (labels.where(F.char_length("_low") >= k)
             .select("label", "position", "_low", F.lit(k).alias("_k"), grams("_low", k).alias("_gram")))
        label_grams = g if label_grams is None else label_grams.unionByName(g)

    # How many labels hold each n-gram: a table no larger than the label index.
    freq = label_grams.groupBy("_k", "_gram").agg(F.count(F.lit(1)).alias("_df"))
    length = F.least(F.char_length("_term"), F.lit(gram))
    term_grams = terms.select("_term", length.alias("_k"), grams("_term", length).alias("_gram"))
    rarest = (term_grams.join(freq, ["_k", "_gram"], "left")
              .groupBy("_term")
              .agg(F.min_by(F.struct("_k", "_gram"),
                             F.struct(F.coalesce("_df", F.lit(0)), F.col("_gram"))).alias("_key"))
              .select("_term", "_key._k", "_key._gram"))
    # Both sides take few bytes but much work, so the number of tasks is set rather than left to their size.
    key = ["_k", "_gram", "_share"]
    tasks = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(GRAM_SHARES - 1)))
    asked = terms.join(rarest, "_term").withColumn("_share", shares).repartition(tasks, *key)
    index = label_grams.withColumn("_share", F.pmod(F.hash("label"), F.lit(GRAM_SHARES))).repartition(tasks, *key)
    return (asked.join(index, key).where(F.col("_low").contains(F.col("_term")))
            .select(*terms.columns, "label", "position"))


def search_term_hits(searches: DataFrame, listing: DataFrame) -> DataFrame:
    """Per distinct lower-cased typed term: how many searches typed it and how many selectable
    labels it matches (0 for terms that match nothing, including those under two characters)."""
    terms = searches.where(F.char_length("term") >= 2).select(folded("term").alias("_term")).distinct()
    hits = _term_matches(terms, listing).groupBy("_term").agg(F.count(F.lit(1)).alias("_n"))
    return (searches.groupBy(folded("term").alias("term"))
            .agg(F.count(F.lit(1)).alias("n_searches"))
            .join(hits, F.col("term") == F.col("_term"), "left")
            .select("term", "n_searches", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_labels")))


def items_by_title(titles: DataFrame, selectable: DataFrame) -> DataFrame:
    """Every selectable item of each distinct ``title``, whatever its year, and how many there are.

    Tells remakes and re-releases of one title apart.  A null or unmatched title gives no row.
    """
    counts = selectable.groupBy("title").agg(F.count(F.lit(1)).alias("n_items"))
    return (titles.select("title").distinct().join(selectable, "title").join(counts, "title")
            .select("title", "item", "year", "label", "n_items"))
