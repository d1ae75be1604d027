"""Near-duplicate detection using MinHash LSH with tensored banding, without enumerating all pairs in a bucket."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from findling.llm import shingles
from findling.llm.components import Forest, find_connected_components
from findling.llm.corpus import (
    map_text_chunks,
    select_texts,
    unnest_columns,
    nest_columns,
)
from findling.operators.joins import lookup_join, disable_broadcast, salted_join
from findling.runtime import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MAX_MISS_PROBABILITY = 1e-6

# Number of size classes between a set and the smallest set it can match. Does not affect results.
_SIZE_CLASSES = 4


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    max_miss: float = MAX_MISS_PROBABILITY,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    Shingles are ``shingle_words`` consecutive words with A-Z lowercased; a shorter text is a single shingle.

    1. Deduplicate identical sets, using the smallest ``doc_id`` as the representative.
    2. Drop half-keys unique to one set and pair the rest into LSH bucket keys.
    3. Compare each bucket's members with its most typical member, using the full shingle sets.
    4. Where a bucket still spans several components, use prefix filtering to find every edge between them.

    A matching pair can only be missed if it shares no LSH bucket. The probability is at most ``max_miss`` at the
    threshold and much lower above it. Cost is linear in the size of a duplicate cluster; only the last step is
    superlinear, and only for large numbers of variants close to the threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable ID) and ``kept`` for each input row.
    A text with no words has an empty set and matches nothing. Duplicate rows get the same result, and a
    ``doc_id`` shared by several texts gets the edges of all of them. Other columns are ignored.
    """
    texts = select_texts(docs)
    rule = _SimilarityRule(shingle_words, min_percent)
    bands = shingles.TensoredBands.for_similarity(min_percent / 100, max_miss)
    signature = map_text_chunks(
        partial(shingles.signatures, shingle_words, bands),
        shingles.SIGNATURE_SCHEMA,
        "text",
    )
    signatures = materialize(
        texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )

    duplicate_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    with_first_id = lookup_join(
        signatures, duplicate_sets, "set_key", spread_by="doc_id", how="left"
    )
    grouped = with_first_id.withColumn("component_id", coalesce("first_id", "doc_id"))

    star_edges = materialize(
        _build_star_edges(grouped.filter("doc_id = component_id AND n_shingles > 0"))
    )
    candidate_ids = star_edges.select(
        explode(array("first", "second")).alias("doc_id")
    ).distinct()
    candidates = materialize(
        lookup_join(texts.filter("text IS NOT NULL"), candidate_ids, "doc_id")
    )
    components = find_connected_components(rule.confirm(star_edges, candidates))
    grouped = components.lift(
        grouped.select("doc_id", "n_shingles", "component_id"),
        "component_id",
        spread_by="doc_id",
    )

    unresolved = lookup_join(
        candidates, _find_unresolved_members(star_edges, components), "doc_id"
    )
    pairs = materialize(rule.pairs_across_groups(unresolved))
    if not pairs.isEmpty():
        edges = rule.confirm(pairs, candidates).selectExpr(
            "first_group AS first", "second_group AS second"
        )
        grouped = find_connected_components(edges).lift(
            grouped, "component_id", spread_by="doc_id"
        )
    return grouped.select(
        "doc_id", "n_shingles", "component_id", expr("doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each cluster, breaking ties by the text that sorts first."""
    results_by_id = find_near_duplicates(docs, shingle_words, min_percent).groupBy(
        "doc_id"
    )
    id_stats = results_by_id.agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicates = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
    rows = nest_columns(docs)
    deduplicated = lookup_join(
        rows, duplicates.select("doc_id"), "doc_id", how="anti"
    ).select("row", "text")
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        first_row = min_by(
            struct("row", "text"), struct("text", col("row").cast("string"))
        ).alias("first")
        deduplicated = deduplicated.union(
            lookup_join(rows, repeated_ids, "doc_id")
            .groupBy("doc_id")
            .agg(first_row)
            .select("first.*")
        )
    return unnest_columns(deduplicated, text=col("text"))


def _build_star_edges(signatures: DataFrame) -> DataFrame:
    """Return distinct edges from each bucket's most typical member (``first``) to its other members (``second``).

    Typicality is the total frequency of a set's half-keys. A document with many edited copies is therefore
    the center of most of their buckets, so each copy needs only a few comparisons.
    """
    half_keys = signatures.select("doc_id", explode("halves").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    is_left = col("half") % 2 == 0
    keys_by_doc = materialize(
        lookup_join(half_keys, shared_keys, "half", spread_by="doc_id")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
            F.sum("count").alias("typicality"),
        )
    )
    entries = (
        keys_by_doc.select("*", explode("lefts").alias("left"))
        .select("*", explode("rights").alias("right"))
        .select(xxhash64("left", "right").alias("bucket"), "doc_id", "typicality")
    )
    # The fractional hash breaks ties consistently across buckets; a single numeric rank allows hash aggregation.
    rank = col("typicality") + xxhash64("doc_id") / 2.0**65
    centers = entries.groupBy("bucket").agg(
        max_by("doc_id", rank).alias("first"), count("*").alias("size")
    )
    members = entries.select("bucket", col("doc_id").alias("second"))
    joined = salted_join(
        members, centers.filter("size > 1").drop("size"), "bucket", spread_by="second"
    )
    return joined.filter("first != second").select("first", "second").distinct()


def _find_unresolved_members(star_edges: DataFrame, components: Forest) -> DataFrame:
    """Return the members of star graphs that span more than one connected component."""
    singletons = star_edges.selectExpr(
        "first", "second AS doc_id", "second AS component_id"
    )
    members = components.lift(singletons, "component_id", spread_by="doc_id")
    mixed_stars = (
        members.groupBy("first")
        .agg(expr("min(component_id) < max(component_id) AS mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(members, mixed_stars, "first", spread_by="doc_id")
        .select("doc_id", "component_id")
        .distinct()
    )


@dataclass(frozen=True)
class _SimilarityRule:
    """The shingle size and Jaccard threshold that define a near-duplicate pair."""

    shingle_words: int
    min_percent: int

    def confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the (``first``, ``second``) pairs whose full shingle sets meet the similarity threshold."""
        with_first = salted_join(
            pairs, texts.toDF("first", "first_text"), "first", spread_by="second"
        )
        with_both = with_first.join(
            disable_broadcast(texts.toDF("second", "second_text")), "second"
        )
        compare = partial(shingles.are_similar, self.shingle_words, self.min_percent)
        is_similar = map_text_chunks(
            compare, "boolean", "first_text", "second_text"
        ).alias("linked")
        return (
            with_both.select(*pairs.columns, is_similar).filter("linked").drop("linked")
        )

    def pairs_across_groups(self, docs: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs that exact overlap bounds cannot prune."""
        prefixes = materialize(self._prefixes(docs))
        percent = self.min_percent
        counts = prefixes.groupBy("shingle", "component_id").count()
        largest = counts.groupBy("shingle").agg(
            max_by("component_id", "count").alias("largest")
        )
        # Every cross-component pair has a member outside the largest component, so avoid joining that one to itself.
        outside_largest = lookup_join(
            prefixes, largest, "shingle", spread_by="doc_id"
        ).filter("component_id != largest")
        joined = self._meet(prefixes, outside_largest)
        hamming_sql = " + ".join(
            f"bit_count(parities[{i}] ^ other.parities[{i}])"
            for i in range(shingles.PARITY_WORDS)
        )
        return (
            joined.filter("component_id != other.component_id")
            .filter("component_id = other.largest OR doc_id < other.doc_id")
            .filter(
                f"{100 + percent} * least(n_left, other.n_left) >= {percent} * (size + other.size)"
            )
            .filter(
                f"{100 + percent} * ({hamming_sql}) <= {100 - percent} * (size + other.size)"
            )
            .selectExpr(
                "other.doc_id AS first",
                "doc_id AS second",
                "other.component_id AS first_group",
                "component_id AS second_group",
            )
            .distinct()
        )

    def _meet(self, prefixes: DataFrame, other_prefixes: DataFrame) -> DataFrame:
        """Join each prefix row to the ``other`` rows with the same shingle and enough possible overlap for its size.

        A heavily edited copy has so few remaining shingles that it can only match a smaller set. Including the
        size class in the join key avoids pairing it with the many copies of its own size.
        """
        percent = self.min_percent

        def get_size_class(size_expr: str) -> Column:
            return floor(
                log(expr(size_expr))
                * (_SIZE_CLASSES / math.log(100 / min(percent, 99)))
            )

        min_size = f"({percent} * size + 99) div 100"
        max_size = f"{100 + percent} * n_left div {percent} - size"
        size_classes = explode(
            sequence(get_size_class(min_size), get_size_class(max_size))
        ).alias("size_class")
        exploded = other_prefixes.select(struct("*").alias("other"), size_classes)
        return salted_join(
            prefixes.withColumn("key", xxhash64("shingle", get_size_class("size"))),
            exploded.select(
                xxhash64("other.shingle", "size_class").alias("key"), "other"
            ),
            "key",
            spread_by="doc_id",
        )

    def _prefixes(self, docs: DataFrame) -> DataFrame:
        """Return each set's prefix: enough of its rarest shingles that any matching set must share at least one.

        ``n_left`` counts a shingle and the more frequent ones after it, which bounds any overlap starting there.
        Shingles unique to one component cannot match across components, so most sets have an empty prefix.
        """
        shingle_list = map_text_chunks(
            partial(shingles.listings, self.shingle_words),
            shingles.SHINGLE_LIST_SCHEMA,
            "text",
        )
        shingle_sets = materialize(
            docs.select("doc_id", "component_id", shingle_list.alias("listing"))
            .select(
                "doc_id",
                "component_id",
                "listing.*",
                size("listing.shingles").cast("long").alias("size"),
            )
            .withColumn("row_no", monotonically_increasing_id())
        )
        postings = shingle_sets.select(
            "row_no", "component_id", explode("shingles").alias("shingle")
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(
                count("*").alias("count"),
                expr("min(component_id) < max(component_id) AS mixed"),
            )
            .filter("mixed")
            .drop("mixed")
        )
        by_frequency_desc = sort_array(
            collect_list(struct("count", "shingle")), asc=False
        )["shingle"]
        postings_by_row = lookup_join(
            postings, shared_shingles, "shingle", spread_by="row_no"
        ).groupBy("row_no")
        min_overlap = expr(f"({self.min_percent} * size + 99) div 100").cast("int")
        prefix = posexplode(F.slice("ranked", min_overlap, size("ranked"))).alias(
            "place", "shingle"
        )
        return (
            shingle_sets.drop("shingles")
            .join(postings_by_row.agg(by_frequency_desc.alias("ranked")), "row_no")
            .select("doc_id", "component_id", "size", "parities", prefix)
            .withColumn("n_left", (min_overlap + col("place")).cast("long"))
            .drop("place")
        )
