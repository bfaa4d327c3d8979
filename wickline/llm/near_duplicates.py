"""Near-duplicate detection using a MinHash LSH forest.

Follows Bawa, Condie and Ganesan (2005). Each tree sorts documents by a label of MinHash values, and
the neighbors with the longest common prefix become candidates. Documents that share a minimum-depth
prefix form a bucket (the ``region`` column), and buckets larger than ``leaf_size`` are split into
small leaves by longer prefixes. Candidate pairs are verified on their full shingle sets, in two
passes that avoid quadratic work in the size of a duplicate group:

1. Compare each document with its nearest neighbors and, in an oversized bucket, with the bucket's
   center (its most representative document). This connects nearly all duplicates.
2. Compare the remaining pairs that are still in different components: pairs within a leaf and,
   since oversized buckets may not split into small leaves, all pairs of their documents that an
   exact prefix filter cannot rule out.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from wickline.llm.batches import make_batch_udf
from wickline.llm.columns import (
    attach,
    unique_column_name,
    row_key,
    sanitise_text,
    with_struct_fields,
)
from wickline.llm.minhash import DIGIT_BYTES, LshForest
from wickline.llm.sieve import split_by_bloom_filter
from wickline.llm.stages import settle, materialize_steps
from wickline.plans.components import update_components, component_members
from wickline.plans.joins import join_lookup

# Maximum number of neighbors each document is compared with in the first pass.
_FIRST_TRIES = 3
# Target nodes per salt when joining an oversized bucket to its center. The largest buckets exceed
# this because the number of salts is capped.
_PART_NODES = 64
_MAX_PARTS = 1 << 16


def with_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 75,
    forest: LshForest = LshForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which flags each group's smallest id.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``min_percent`` percent, and ``component_id`` is the smallest id in the connected component.
    Texts are never truncated. Null and empty texts, and texts with no words, have no shingles and
    no edges. Duplicate rows get the same result. A row with a null id is matched like any other,
    but is kept only if every id in its group is null. Empty input gives empty output.
    """
    groups = _assign_duplicate_groups(docs, min_percent, forest, id_col, text_col)
    results = groups.select("key", struct("n_shingles", "component_id", "kept"))
    group_col = unique_column_name(docs, "_group")
    joined = attach(docs, row_key(id_col, text_col), results, group_col)
    return with_struct_fields(joined, col(group_col)).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    forest: LshForest = LshForest(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``with_duplicate_groups`` marks as kept, deduplicated by id and text.

    Columns are unchanged. Rows that a Bloom filter rules out as duplicates skip the shuffle.
    """
    key_col = unique_column_name(docs, "_key")
    key = row_key(id_col, text_col)
    groups = _assign_duplicate_groups(docs, min_percent, forest, id_col, text_col)
    candidates, non_duplicates = split_by_bloom_filter(
        docs, key, groups.filter("NOT kept OR n_rows > 1").select("key")
    )
    deduplicated = (
        candidates.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(
            groups.filter("NOT kept").select(col("key").alias(key_col)), key_col, "anti"
        )
        .drop(key_col)
    )
    return non_duplicates.unionByName(deduplicated)


def _assign_duplicate_groups(
    docs: DataFrame, min_percent: int, forest: LshForest, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, n_rows, kept)`` for each distinct id and text."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), sanitise_text(text_col).alias("text")
    )
    sketch_udf = make_batch_udf(
        partial(map, forest.sketch), "size long, digest binary, labels binary"
    )

    def build_groups() -> DataFrame:
        sketched = with_struct_fields(texts, sketch_udf("text")).drop("text")
        sketches = settle(sketched.withColumn("node", monotonically_increasing_id()))
        # Collapse rows with identical shingle sets into one representative node.
        exact_groups = settle(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min("key.id").alias("first_id"),
                (count("*") > 1).alias("has_copies"),
            )
        )
        roots = _find_connected_components(
            _select_representatives(sketches, exact_groups), texts, min_percent, forest
        )
        members = _with_root(exact_groups, roots)
        min_ids = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
        group_ids = join_lookup(members, min_ids, ["root"]).select("digest", "group_id")
        component_id = coalesce("group_id", "key.id")
        return (
            join_lookup(sketches, group_ids, ["digest"], "left")
            .select(
                "key",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
            )
            .groupBy("key", "n_shingles", "component_id")
            .agg(count("*").alias("n_rows"))
            .withColumn("kept", col("key.id").eqNullSafe(col("component_id")))
        )

    return materialize_steps(build_groups)


def _select_representatives(sketches: DataFrame, exact_groups: DataFrame) -> DataFrame:
    """Select one sketch per shingle set. A Bloom filter lets unique sets skip the shuffle."""
    duplicate_digests = exact_groups.filter("has_copies").select("digest")
    candidates, singletons = split_by_bloom_filter(
        sketches.filter("size > 0"), col("digest"), duplicate_digests
    )
    return singletons.unionByName(settle(candidates.join(exact_groups, "node", "semi")))


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, min_percent: int, forest: LshForest
) -> DataFrame:
    """Return ``(node, root)`` for every node with at least one edge."""
    bucketed = settle(_filter_shared_prefixes(nodes, forest))
    oversized = bucketed.filter(col("region_size") > forest.leaf_size)
    leaves = settle(_leaves(bucketed, forest))
    shingle_sets = settle(_build_shingle_sets(nodes, bucketed, texts, forest))

    first_pass_pairs = _find_nearest_predecessors(leaves, forest).unionByName(
        _to_centres(oversized, shingle_sets)
    )
    roots = component_members(
        _verify_pairs(first_pass_pairs, shingle_sets, min_percent)
    )

    oversized_pairs = _prefix_filter(
        _with_root(shingle_sets.filter("n_crowds > 0"), roots), min_percent
    )
    second_pass_pairs = _generate_leaf_pairs(
        _with_root(leaves, roots), min_percent
    ).unionByName(oversized_pairs)
    new_edges = settle(_verify_pairs(second_pass_pairs, shingle_sets, min_percent))
    return roots if new_edges.isEmpty() else update_components(roots, new_edges)


def _filter_shared_prefixes(nodes: DataFrame, forest: LshForest) -> DataFrame:
    """Return each node's label for every tree in which it shares a bucket with another node."""
    label_bytes = forest.max_depth * DIGIT_BYTES
    tree_labels = (
        nodes.withColumn("tree", explode(sequence(lit(0), lit(forest.trees - 1))))
        .withColumn(
            "label", substring("labels", col("tree") * label_bytes + 1, label_bytes)
        )
        .select(
            "node",
            "size",
            "tree",
            "label",
            _prefix_hash(lit(forest.min_depth)).alias("region"),
        )
    )
    bucket_sizes = tree_labels.groupBy("region").agg(count("*").alias("region_size"))
    shared_buckets = settle(bucket_sizes.filter("region_size > 1"))
    tree_labels, _ = split_by_bloom_filter(
        tree_labels, col("region"), shared_buckets.select("region")
    )
    return join_lookup(tree_labels, shared_buckets, ["region"])


def _leaves(bucketed: DataFrame, forest: LshForest) -> DataFrame:
    """Add ``leaf``, the hash of the shortest prefix shared by at most ``leaf_size`` nodes.

    Rows with no such prefix are dropped.
    """
    is_small_bucket = col("region_size") <= forest.leaf_size
    depths = sequence(lit(forest.min_depth + 1), lit(forest.max_depth))
    prefixes = (
        bucketed.filter(~is_small_bucket)
        .withColumn("depth", explode(depths))
        .withColumn("prefix", _prefix_hash(col("depth")))
    )
    leaf_prefixes = (
        prefixes.groupBy("prefix").count().filter(col("count") <= forest.leaf_size)
    )
    columns = ["node", "size", "tree", "label"]
    deep_leaves = (
        join_lookup(prefixes, leaf_prefixes, ["prefix"])
        .groupBy(*columns)
        .agg(min_by("prefix", "depth").alias("leaf"))
    )
    return (
        bucketed.filter(is_small_bucket)
        .select(*columns, col("region").alias("leaf"))
        .unionByName(deep_leaves)
    )


def _build_shingle_sets(
    nodes: DataFrame, bucketed: DataFrame, texts: DataFrame, forest: LshForest
) -> DataFrame:
    """Return the full shingle set and oversized bucket count of each node that has a neighbor."""
    is_oversized = col("region_size") > forest.leaf_size
    oversized_counts = bucketed.groupBy("node").agg(
        count_if(is_oversized).alias("n_crowds")
    )
    candidate_nodes = settle(
        nodes.join(oversized_counts, "node").select("key", "node", "size", "n_crowds")
    )
    texts, _ = split_by_bloom_filter(texts, col("key"), candidate_nodes.select("key"))
    shingles_udf = make_batch_udf(partial(map, forest.shingles), "array<long>")
    # Duplicate rows are dropped map-side before the only shuffle of the texts, avoiding hot keys.
    return (
        texts.dropDuplicates(["key"])
        .join(candidate_nodes, "key")
        .select("node", "size", "n_crowds", shingles_udf("text").alias("shingles"))
    )


def _find_nearest_predecessors(leaves: DataFrame, forest: LshForest) -> DataFrame:
    """Pair each node with its label-order predecessors that have the longest common prefixes."""
    leaf_window = Window.partitionBy("leaf").orderBy("label", "node")
    common_prefix_length = sum(
        (substring("label", 1, length) == substring("before", 1, length)).cast("int")
        for length in range(
            DIGIT_BYTES, DIGIT_BYTES * forest.max_depth + 1, DIGIT_BYTES
        )
    )
    rank_window = Window.partitionBy("node").orderBy(
        common_prefix_length.desc(), "other"
    )
    return (
        leaves.withColumn("other", lag("node").over(leaf_window))
        .withColumn("before", lag("label").over(leaf_window))
        .filter("other IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= _FIRST_TRIES)
        .select("node", "other")
    )


def _to_centres(oversized: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Pair each node in an oversized bucket with the bucket's center.

    The center is the member that appears in the most oversized buckets, and is likely the original.
    """
    members = oversized.join(shingle_sets.select("node", "n_crowds"), "node")
    center = min_by("node", struct(-col("n_crowds"), "size", "node")).alias("other")
    n_salts = least(ceil(col("region_size") / _PART_NODES), lit(_MAX_PARTS))
    centers = (
        members.groupBy("region", "region_size")
        .agg(center)
        .select("region", "other", explode(sequence(lit(0), n_salts - 1)).alias("part"))
    )
    salted = oversized.select(
        "region", "node", pmod(xxhash64("node"), n_salts).alias("part")
    )
    # Repartition explicitly to distribute rows by salt even if Spark broadcasts the centers.
    repartitioned = salted.repartition("region", "part")
    return repartitioned.join(centers, ["region", "part"]).select("node", "other")


def _generate_leaf_pairs(leaves: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs within a leaf that are in different components and pass the set size filter."""
    members = leaves.groupBy("leaf").agg(
        array_agg(struct("node", "root", "size")).alias("all")
    )

    def is_candidate(other: Column) -> Column:
        sizes = (other["size"], col("size"))
        sizes_compatible = 100 * least(*sizes) >= min_percent * greatest(*sizes)
        return (other["root"] < col("root")) & sizes_compatible

    other_node = explode(F.filter("all", is_candidate)["node"]).alias("other")
    return members.select("all", inline("all")).select("node", other_node)


def _prefix_filter(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return cross-component candidate pairs among the given sets, with no false negatives.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the number of
    shingles either has left from their first shared shingle onward (Xiao et al., 2008). A passage
    quoted by many documents therefore yields no pairs unless it is long enough to meet the
    similarity threshold.
    """
    postings = shingle_sets.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    suffix_window = Window.partitionBy("node").orderBy(desc("count"), desc("shingle"))
    prefixes = settle(
        join_lookup(postings, frequencies, ["shingle"])
        .withColumn("rest", row_number().over(suffix_window).cast("long"))
        .filter(100 * col("rest") >= min_percent * col("size"))
        .select("shingle", "node", "root", "size", "rest")
    )
    # Every cross-component pair has a node outside the shingle's largest component, so only those
    # nodes need to probe.
    largest_components = (
        prefixes.groupBy("shingle", "root")
        .agg(count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            max_by("root", struct("n", "root")).alias("main"),
            F.min("size").alias("least"),
        )
    )
    probes = join_lookup(prefixes, largest_components, ["shingle"]).filter(
        (col("root") != col("main"))
        & _meets_jaccard_threshold(col("rest"), "size", "least", min_percent)
    )
    other_prefixes = prefixes.toDF(
        "shingle", "other", "other_root", "other_size", "other_rest"
    )
    return (
        join_lookup(other_prefixes, probes, ["shingle"])
        .filter(col("root") != col("other_root"))
        .filter(
            _meets_jaccard_threshold(
                least("rest", "other_rest"), "size", "other_size", min_percent
            )
        )
        .select("node", "other")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose full shingle sets meet the Jaccard threshold."""
    pair_cols = ("node", "other")
    pairs = (
        pairs.filter("node != other")
        .select(greatest(*pair_cols), least(*pair_cols))
        .toDF(*pair_cols)
    )
    pairs, shingle_sets = settle(pairs.distinct()), shingle_sets.select(
        "node", "size", "shingles"
    )
    left_sets, right_sets = (
        split_by_bloom_filter(shingle_sets, col("node"), pairs.select(c))[0]
        for c in pair_cols
    )
    right_sets = right_sets.toDF("other", "other_size", "other_shingles")
    joined = join_lookup(join_lookup(pairs, left_sets, ["node"]), right_sets, ["other"])
    overlap = F.size(array_intersect("shingles", "other_shingles")).cast("long")
    return joined.filter(
        _meets_jaccard_threshold(overlap, "size", "other_size", min_percent)
    ).select(*pair_cols)


def _meets_jaccard_threshold(
    overlap: Column, size: str, other_size: str, min_percent: int
) -> Column:
    """Check whether ``overlap`` is at least ``min_percent`` percent of the two sets' union size."""
    return (100 + min_percent) * overlap >= min_percent * (col(size) + col(other_size))


def _prefix_hash(depth: Column) -> Column:
    return xxhash64("tree", substring("label", 1, depth * DIGIT_BYTES))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
