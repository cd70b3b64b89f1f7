"""Near-duplicate detection using an exact, vertically partitioned Jaccard self-join on word shingles.

1. Partition the ordered shingle space into fragments and find the shared shingles in each (`shingles.py`).
   Documents that share too few shingles, as most do, are singletons.
2. Deduplicate identical shingle sets, keeping the document with the smallest id as the representative.
3. Generate candidates by prefix filtering: sufficiently similar sets must share one of their rarest shingles. In each
   such shingle's posting list, pair a few pivots with the documents in other groups, then remove the pivots.
4. Compute each pair's overlap per fragment and sum the results. Merge the groups of pairs that meet the threshold.

Steps 3 and 4 repeat, with more pivots each time, until no posting list spans multiple groups. The groups match those
of the full join, but a thousand near duplicates cost about a thousand comparisons instead of half a million. When the
pairs themselves are needed, `jaccard_join` verifies all prefix-filter candidates as in step 4.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import connected_components
from deskpulse.llm.corpus import PassthroughColumns, text_or_empty
from deskpulse.llm.shingles import find_shared_shingles
from deskpulse.llm.tasks import releasing_shuffles, spread, materialize_with_stats
from deskpulse.operators.joins import join_null_safe
from deskpulse.sources.tables import write_table
from deskpulse.sources.workspace import (
    materialize,
    new_scratch_path,
    temporary_scratch,
    write_with_metrics,
)

_OVERLAP_FRAGMENT_BITS = 3
_PIVOT_GROWTH = 32
_PAIRS_PER_SALT = 512
_HOLDERS_PER_BLOCK = 512


class JaccardJoin(NamedTuple):
    """Result of `jaccard_join`. Documents with identical shingle sets form a class, identified by its smallest doc_id.

    `members` has doc_id, n_shingles and class_id for every document. `links` has one row per pair of classes that meets
    the threshold: class_id, other_id (the larger id), overlap (in shingles) and jaccard.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame,
    n_words: int = 5,
    least_pct: int = 80,
    fragment_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (the smallest doc_id in its connected component).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `least_pct` percent. Text is
    split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `n_words` is a single shingle. A text
    that is null or has no words has no shingles and forms its own group. Long texts are not truncated. One fragment is
    created per `fragment_bytes` of text, which bounds task memory.

    For duplicate doc_ids, the row whose text sorts first is used. Rows with a null id are dropped, other columns
    are ignored, and empty input returns an empty result.
    """
    texts = _deduplicate_by_id(documents.select("doc_id", "text"))
    return _compute_groups(texts, n_words, least_pct, fragment_bytes)


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = 5,
    least_pct: int = 80,
    fragment_bytes: int = 12 * 2**20,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group from `find_near_duplicate_groups`, with all its columns."""
    documents = _deduplicate_by_id(documents)
    groups = _compute_groups(documents, n_words, least_pct, fragment_bytes)
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id"), "near-duplicates"
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def jaccard_join(
    documents: DataFrame,
    n_words: int = 5,
    least_pct: int = 80,
    fragment_bytes: int = 12 * 2**20,
) -> JaccardJoin:
    """Return all near-duplicate pairs with their similarity, for auditing groups or tuning the threshold.

    Arguments and edge cases are the same as in `find_near_duplicate_groups`. Exact duplicates add no links, but near
    duplicates can add quadratically many, so prefer that function when only the groups are needed.
    """
    spark = documents.sparkSession
    texts = _deduplicate_by_id(documents.select("doc_id", "text"))
    members_path = new_scratch_path(spark, "duplicate-classes")
    links_path = new_scratch_path(spark, "duplicate-links")
    with temporary_scratch(spark), releasing_shuffles(spark):
        members, sets = _group_identical_sets(texts, n_words, least_pct, fragment_bytes)
        sets = materialize(sets, "sets")
        candidates = materialize(
            _generate_candidate_pairs(sets, least_pct), "candidates"
        )
        links = _filter_similar_pairs(candidates, sets, least_pct).selectExpr(
            "pivot_id AS class_id",
            "holder_id AS other_id",
            "overlap",
            "overlap / (both_sizes - overlap) AS jaccard",
        )
        members = members.withColumnRenamed("node", "class_id")
        return JaccardJoin(
            write_table(members, members_path), write_table(links, links_path)
        )


def overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the shingle overlap to (pivot_id, holder_id) `pairs` by summing the intersection sizes of all fragments.

    A pivot's segments are replicated for each `salt` of its pairs, to distribute a large group across tasks.
    """
    segments = sets.select("doc_id", F.posexplode("segments")).filter(F.size("col") > 0)
    salted_pivots = (
        pairs.select("pivot_id", "salt")
        .distinct()
        .join(segments.toDF("pivot_id", "fragment", "ones"), "pivot_id")
    )
    return (
        pairs.join(salted_pivots, ["pivot_id", "salt"])
        .join(
            segments.toDF("holder_id", "fragment", "others"), ["holder_id", "fragment"]
        )
        .groupBy(*pairs.columns)
        .agg(F.sum(F.size(F.array_intersect("ones", "others"))).alias("overlap"))
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, least_pct: int
) -> DataFrame:
    return overlaps(pairs, sets).filter(
        f"overlap * {100 + least_pct} >= both_sizes * {least_pct}"
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per non-null doc_id. Ids are normally unique, so check them first to avoid shuffling the texts."""
    documents = documents.filter(F.col("doc_id").isNotNull())
    if (
        documents.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return documents
    passthrough = PassthroughColumns(
        documents, doc_id=F.col("doc_id"), text=text_or_empty()
    )
    row = F.struct(*passthrough.rows.columns)
    deduplicated = passthrough.rows.groupBy("doc_id").agg(
        F.min_by(row, F.struct("text", row.cast("string"))).alias("row")
    )
    return passthrough.restore(materialize(deduplicated.select("row.*"), "documents"))


def _compute_groups(
    documents: DataFrame, n_words: int, least_pct: int, fragment_bytes: int
) -> DataFrame:
    spark = documents.sparkSession
    result_path = new_scratch_path(spark, "duplicate-groups")
    with temporary_scratch(spark), releasing_shuffles(spark):
        members, sets = _group_identical_sets(
            documents, n_words, least_pct, fragment_bytes
        )
        grouped = members.join(_find_components(sets, least_pct), "node", "left")
        result = grouped.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "node").alias("component_id"),
        )
        return write_table(result, result_path)


def _group_identical_sets(
    documents: DataFrame, n_words: int, least_pct: int, fragment_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Map each document to a representative node, the smallest doc_id with the same shingle set.

    Return the mapping (doc_id, n_shingles, node) and the representatives' sets from `_build_prefix_sets`.
    """
    if n_words < 1 or not 0 < least_pct <= 100:
        raise ValueError("n_words must be positive, and least_pct from 1 to 100")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()
    )
    text_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    n_fragments = max(
        text_bytes // fragment_bytes + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    sets = materialize(
        find_shared_shingles(spread(texts), n_words, least_pct, n_fragments), "shingles"
    )
    candidate_sets = sets.filter(F.size("shingles") > 0)
    duplicates = materialize(_find_duplicate_sets(candidate_sets), "copies")
    node = F.coalesce("original", "doc_id").alias("node")
    members = sets.join(duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", node
    )
    return members, _build_prefix_sets(
        candidate_sets.join(duplicates, "doc_id", "anti"), least_pct
    )


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Map each duplicate's doc_id to `original`, the smallest id with the same set. Compares 128-bit digests."""
    digests = sets.filter(F.size("shingles") == F.col("n_shingles")).select(
        "doc_id",
        F.xxhash64("shingles").alias("forward"),
        F.xxhash64(F.lit(1), F.reverse("shingles")).alias("backward"),
    )
    originals = digests.groupBy("forward", "backward").agg(
        F.min("doc_id").alias("original")
    )
    duplicates = join_null_safe(
        digests, originals, ["forward", "backward"], "inner"
    ).filter("doc_id != original")
    return duplicates.select("doc_id", "original")


def _build_prefix_sets(sets: DataFrame, least_pct: int) -> DataFrame:
    """Return sets that still share enough shingles, with `segments` (by fragment) and `prefix` (the rarest shingles).

    Unshared shingles are the rarest, so they count toward the prefix length even though they are not stored.
    """
    postings = sets.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    doc_frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shingles = F.col("ranked.shingle")
    n_shared = F.size("ranked")
    min_overlap = F.expr(f"(n_shingles * {least_pct} + 99) div 100")
    half_range = 2**_OVERLAP_FRAGMENT_BITS // 2

    def get_segment(fragment: int) -> Column:
        return F.filter(
            shingles,
            lambda shingle: F.shiftright(shingle, 64 - _OVERLAP_FRAGMENT_BITS)
            == fragment,
        )

    return (
        join_null_safe(postings, doc_frequencies, ["shingle"], "inner")
        .repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
        .filter(n_shared >= min_overlap)
        .select(
            "doc_id",
            "n_shingles",
            n_shared.alias("n_shared"),
            F.slice(shingles, 1, (n_shared - min_overlap + 1).cast("int")).alias(
                "prefix"
            ),
            F.array(*map(get_segment, range(-half_range, half_range))).alias(
                "segments"
            ),
        )
    )


def _build_prefix_postings(
    sets: DataFrame, least_pct: int, *columns: Column
) -> DataFrame:
    """Return one posting per set and prefix shingle. `columns` may use `pos`, the shingle's index in the prefix."""
    # Positional filter: if this is the rarest shingle two sets share, their overlap is limited to the shingles from
    # this position on. That meets the threshold only if the other set has at most `max_size` shingles.
    max_size = F.expr(
        f"(n_shared - pos) * {100 + least_pct}L div {least_pct} - n_shingles"
    )
    return sets.select("*", F.posexplode("prefix")).select(
        F.col("col").alias("shingle"),
        F.col("doc_id").alias("node"),
        "n_shingles",
        max_size.alias("reach"),
        *columns,
    )


def _generate_candidate_pairs(sets: DataFrame, least_pct: int) -> DataFrame:
    """Return all pairs of sets that pass the prefix and positional filters, with the smaller id as the pivot.

    To avoid skew, long posting lists are split into blocks and each pair of blocks gets its own join key.
    """
    postings = _build_prefix_postings(
        sets, least_pct, F.get("prefix", F.col("pos") - 1).alias("previous")
    )
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("members"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        .filter("members > 1")
    )
    n_blocks = F.ceil(F.col("members") / _HOLDERS_PER_BLOCK)
    salted = (
        join_null_safe(postings, shingle_stats, ["shingle"], "inner")
        .filter("smallest <= reach AND n_shingles <= farthest")
        .select(
            *postings.columns,
            n_blocks.alias("n_salts"),
            F.pmod(F.xxhash64("node"), n_blocks).alias("block"),
        )
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)))
    )
    same_key = F.expr(
        "p.shingle = h.shingle AND p.block = h.meets AND p.meets = h.block"
    )
    is_candidate = F.expr(
        "p.node < h.node AND p.n_shingles <= h.reach AND h.n_shingles <= p.reach"
    )
    already_paired = F.expr("coalesce(p.previous = h.previous, false)")
    return _distinct_pairs(
        salted.alias("p").join(
            salted.alias("h"), same_key & is_candidate & ~already_paired
        )
    )


def _find_components(sets: DataFrame, least_pct: int) -> DataFrame:
    """Return (node, component) for each set that is connected to a set with a smaller id."""
    spark = sets.sparkSession
    sets, metrics = write_with_metrics(
        sets,
        new_scratch_path(spark, "sets"),
        n_sets=F.count("*"),
        n_listed=F.sum(F.size("prefix")),
    )
    pending = _build_prefix_postings(sets, least_pct)
    groups = (
        spark.range(1)
        .select(F.col("id").alias("node"), F.col("id").alias("component"))
        .limit(0)
    )
    n_pivots, n_postings = 0, metrics["n_listed"] or 0
    while True:
        labelled = pending.join(groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        postings, posting_stats = materialize_with_stats(
            _with_pivots(labelled, n_pivots), "lists", n_postings
        )
        if not (n_postings := posting_stats["n_rows"]):
            return groups
        similar_pairs = _filter_similar_pairs(
            _generate_pivot_pairs(postings), sets, least_pct
        )
        links, link_stats = materialize_with_stats(
            similar_pairs.select("pivot_group", "holder_group"), "links", n_postings
        )
        if link_stats["n_rows"]:
            merges = connected_components(links, link_stats["n_rows"])
            groups = (
                materialize_with_stats(
                    _merge_groups(groups, merges), "groups", metrics["n_sets"]
                )[0]
                if n_pivots
                else merges
            )
        pending = postings.filter("NOT is_pivot").select(*pending.columns)
        n_pivots = max(n_pivots, 1) * _PIVOT_GROWTH


def _merge_groups(groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply `merges`, relabelling each group's members with the new component of their representative."""
    joined = groups.join(merges.toDF("component", "merged_into"), "component", "left")
    return merges.union(joined.select("node", F.coalesce("merged_into", "component")))


def _with_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Keep the postings that could still match another group on their shingle, and flag the pivots.

    In each posting list, the pivots are the posting with the most slack in its overlap bound, plus about `n_pivots`
    sampled from outside the list's largest group.
    """
    shingle_stats = (
        postings.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("members"),
            F.min("n_shingles").alias("smallest"),
            F.max("reach").alias("farthest"),
            F.min(F.struct(F.col("n_shingles") - F.col("reach"), "node")).alias("best"),
        )
        .groupBy("shingle")
        .agg(
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.ceil(F.sum("members") / _PAIRS_PER_SALT).alias("n_salts"),
            F.min("smallest").alias("smallest"),
            F.max("farthest").alias("farthest"),
            F.min("best")["node"].alias("best"),
        )
        .filter("outsiders > 0")
    )
    is_sampled = (F.col("component") != F.col("largest")) & (
        F.pmod(F.xxhash64("node"), "outsiders") < n_pivots
    )
    return (
        join_null_safe(postings, shingle_stats, ["shingle"], "inner")
        .filter("smallest <= reach AND n_shingles <= farthest")
        .select(
            *postings.columns,
            "n_salts",
            (is_sampled | (F.col("node") == F.col("best"))).alias("is_pivot"),
        )
    )


def _generate_pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair each pivot with the postings of its shingle that are in other groups and pass the positional filter."""
    is_candidate = F.expr(
        "p.shingle = h.shingle AND p.component != h.component AND p.n_shingles <= h.reach AND h.n_shingles <= p.reach"
    )
    is_canonical_order = F.expr("NOT h.is_pivot OR p.node < h.node")
    matches = postings.alias("h").join(
        postings.filter("is_pivot").alias("p"), is_candidate & is_canonical_order
    )
    return _distinct_pairs(
        matches,
        F.col("p.component").alias("pivot_group"),
        F.col("h.component").alias("holder_group"),
    )


def _distinct_pairs(matches: DataFrame, *columns: Column) -> DataFrame:
    """Deduplicate matches between pivots `p` and postings `h`, returning the salted pairs that `overlaps` expects."""
    return (
        matches.groupBy(
            F.col("p.node").alias("pivot_id"),
            F.col("h.node").alias("holder_id"),
            *columns,
            F.expr("p.n_shingles + h.n_shingles").alias("both_sizes"),
        )
        .agg(F.max("p.n_salts").alias("n_salts"))
        .withColumn("salt", F.pmod(F.xxhash64("holder_id"), "n_salts"))
        .drop("n_salts")
    )
