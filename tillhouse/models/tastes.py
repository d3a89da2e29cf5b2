"""Recommend products by grouping buyers with similar purchase histories using MinHash (Das et al., 2007).

Each hash function assigns a person to the group of the lowest-hashing product in their history, so two people share
that group with probability equal to the Jaccard similarity of their histories. A group's preferences are learned from
all of its members' purchases. The cost is linear in purchases, even for a wholesaler who bought the whole catalogue.

A person's score for a product is its highest purchase rate across their groups, including the global group. Each
group's ranking is read only as deep as an exact top-k requires, which avoids a person-by-product cross join.

People, products and groups are integer-encoded internally and decoded for the published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    flatten,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.dates import moment
from tillhouse.models.training import CUTOFF, publish_with_metrics
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import IdEncoder
from tillhouse.operators.ranking import running_totals, sort_into_slices, top_per_key
from tillhouse.recommend.peers import encoded_units
from tillhouse.schema import PERSON, PURCHASED
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

RECOMMENDATIONS = "learned_recommendations"
TASTES = "group_tastes"

HASH_FUNCTIONS = 12
PRIOR_BUYERS = 10
# Number of top-ranked products per group to collect into a single row. This is enough for most buyers.
HEAD_PLACES = 64
# Long histories (e.g. wholesalers) read deep into a ranking, in blocks of this many ranks spread across tasks.
BLOCK_PLACES = 10_000
# The group that contains every person. Other groups are named after a product.
GLOBAL_GROUP = "everyone"
_GLOBAL_GROUP_ID = -1


def _assign_minhash_groups(
    purchases: DataFrame, product_encoder: IdEncoder, hash_functions: int
) -> DataFrame:
    """Return each person's distinct product count (``breadth``) and MinHash ``groups``.

    Hashes use the original product IDs, which are stable across runs.
    """
    # Shuffle before hashing, since one ID is smaller than all of its hashes.
    decoded = product_encoder.decode(
        purchases.withColumn("name", col("product_id")), "name"
    ).repartition(PERSON)
    minhash_products = [
        min_by("product_id", xxhash64(lit(seed), "name"))
        for seed in range(hash_functions)
    ]
    groups = array_distinct(array(lit(_GLOBAL_GROUP_ID), *minhash_products))
    return decoded.groupBy(PERSON).agg(
        count("*").alias("breadth"), groups.alias("groups")
    )


def _explode_groups(df: DataFrame) -> DataFrame:
    return df.withColumn("group", explode("groups")).drop("groups")


def _rank_group_products(
    purchases: DataFrame, person_groups: DataFrame, prior_buyers: int
) -> DataFrame:
    """Rank the products purchased in each group by descending ``score``, with the rank in ``place``.

    The score is the smoothed share of members who bought the product. A single buyer may be noise, so the buyer
    count is reduced by one except in the global group. Adding ``prior_buyers`` to the denominator shrinks the
    scores of small groups.
    """
    group_sizes = (
        _explode_groups(person_groups).groupBy("group").agg(count("*").alias("members"))
    )
    buyer_counts = (
        _explode_groups(lookup_join(purchases, person_groups, PERSON))
        .groupBy("group", "product_id")
        .agg(count("*").alias("buyers"))
    )
    score = (col("buyers") - (col("group") != _GLOBAL_GROUP_ID).cast("int")) / (
        col("members") + prior_buyers
    )
    scored = lookup_join(buyer_counts, group_sizes, "group").select(
        "group", "product_id", score.alias("score")
    )
    ranked = running_totals(
        sort_into_slices(scored, ["group", desc("score"), "product_id"]),
        "group",
        place=lit(1),
    )
    return ranked.select("group", "place", "product_id", "score")


def _decode_rankings(rankings: DataFrame, product_encoder: IdEncoder) -> DataFrame:
    group_name = coalesce(concat(lit("around "), "group"), lit(GLOBAL_GROUP))
    return product_encoder.decode(product_encoder.decode(rankings), "group").withColumn(
        "group", group_name
    )


def _top_for_short_histories(
    person_groups: DataFrame, rankings: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    """Select the top products for short histories, where a person's candidates and purchases fit in a single row."""
    entries = sort_array(
        collect_list(struct((-col("score")).alias("cost"), "product_id"))
    ).alias("entries")
    top_ranked = (
        rankings.filter(col("place") <= HEAD_PLACES).groupBy("group").agg(entries)
    )
    top_ranked = top_ranked.select("group", "entries.cost", "entries.product_id")
    sliced_cols = [
        F.slice(name, 1, (col("breadth") + limit).cast("int")).alias(name)
        for name in ("cost", "product_id")
    ]
    candidates = (
        lookup_join(_explode_groups(person_groups), top_ranked, "group")
        .select(PERSON, *sliced_cols)
        .repartition(PERSON)
        .groupBy(PERSON)
        .agg(
            sort_array(flatten(collect_list(arrays_zip("cost", "product_id")))).alias(
                "entries"
            )
        )
        .select(PERSON, "entries.cost", col("entries.product_id").alias("offered"))
    )
    owned_products = (
        purchases.join(person_groups, PERSON, "left_semi")
        .groupBy(PERSON)
        .agg(collect_list("product_id").alias("own"))
    )
    # array_except also deduplicates, keeping each product's first (highest-scoring) entry.
    unowned = array_except("offered", coalesce("own", array()))
    top_products = candidates.join(owned_products, PERSON, "left").select(
        "*", posexplode(F.slice(unowned, 1, limit)).alias("at", "product_id")
    )
    negated_score = element_at(
        "cost", array_position("offered", col("product_id")).cast("int")
    )
    return top_products.select(
        PERSON,
        (col("at") + 1).alias("rank"),
        "product_id",
        (-negated_score).alias("score"),
    )


def _top_for_long_histories(
    person_groups: DataFrame, rankings: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    """Select the top products for histories of any length, using one row per rank distributed across tasks."""
    ranking_lengths = rankings.groupBy("group").agg(count("*").alias("length"))
    max_rank = least(col("breadth") + limit, "length")
    block_starts = explode(sequence(lit(1), max_rank, lit(BLOCK_PLACES)))
    blocks = (
        lookup_join(_explode_groups(person_groups), ranking_lengths, "group")
        .withColumn("first", block_starts)
        .repartition(PERSON, "first")
    )
    block_ranks = sequence("first", least(max_rank, col("first") + BLOCK_PLACES - 1))
    candidate_ranks = blocks.withColumn("place", explode(block_ranks))
    scores = (
        lookup_join(candidate_ranks, rankings, ["group", "place"])
        .groupBy(PERSON, "product_id")
        .agg(F.max("score").alias("score"))
    )
    unowned = scores.join(purchases, [PERSON, "product_id"], "left_anti")
    top_products = top_per_key(unowned, [PERSON], limit, [desc("score"), "product_id"])
    return top_products.select(PERSON, "rank", "product_id", "score")


def _top_unowned_products(
    person_groups: DataFrame, rankings: DataFrame, purchases: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` products each person hasn't purchased, reading each ranking only as deep as needed."""
    # Every product has a positive score in the global group, so zero scores in other groups can't affect the result.
    rankings = rankings.filter(col("score") > 0)
    has_short_history = col("breadth") + limit <= HEAD_PLACES
    short_history_top = _top_for_short_histories(
        person_groups.filter(has_short_history), rankings, purchases, limit
    )
    return short_history_top.unionByName(
        materialize(
            _top_for_long_histories(
                person_groups.filter(~has_short_history), rankings, purchases, limit
            )
        )
    )


def _count_hits(
    recommendations: DataFrame, test_purchases: DataFrame, metric_name: str
) -> DataFrame:
    return recommendations.join(
        test_purchases, [PERSON, "product_id"], "left_semi"
    ).agg(lit(metric_name), count_distinct(PERSON))


def learned_customer_recommendations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
    limit: int = 10,
    hash_functions: int = HASH_FUNCTIONS,
    prior_buyers: int = PRIOR_BUYERS,
) -> DataFrame:
    """Train on purchases before ``cutoff`` and publish ``limit`` new product recommendations for each of those buyers.

    The metrics count how many people later bought a recommended product, compared with a best-seller baseline.
    """
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "learned-recommendations")
    person_encoder = IdEncoder.of(shop["customers"], PERSON)
    product_encoder = IdEncoder.of(shop["products"], "product_id", in_order=True)
    orders = shop["shop_orders"].withColumn("is_early", col(PURCHASED) < moment(cutoff))
    purchases = encoded_units(
        shop.with_tables(shop_orders=orders), person_encoder, product_encoder
    ).dropna(subset="product_id")
    history = materialize(
        purchases.groupBy(PERSON, "product_id").agg(
            bool_or("is_early").alias("is_early")
        )
    )
    train_purchases = history.filter("is_early")
    test_purchases = history.filter(~col("is_early"))
    person_groups = materialize(
        _assign_minhash_groups(train_purchases, product_encoder, hash_functions)
    )
    rankings = materialize(
        _rank_group_products(train_purchases, person_groups, prior_buyers)
    )
    recommendations = materialize(
        _top_unowned_products(person_groups, rankings, train_purchases, limit)
    )

    rankings_part = store.write(TASTES, _decode_rankings(rankings, product_encoder))
    recommendations_part = store.write(
        RECOMMENDATIONS, person_encoder.decode(product_encoder.decode(recommendations))
    )

    test_persons = person_groups.join(
        test_purchases.select(PERSON).distinct(), PERSON, "left_semi"
    )
    best_sellers = _top_unowned_products(
        test_persons.withColumn("groups", lit([_GLOBAL_GROUP_ID])),
        rankings,
        train_purchases,
        limit,
    )
    metrics = (
        test_persons.agg(lit("test_persons"), count("*"))
        .union(_count_hits(recommendations, test_purchases, "hits"))
        .union(_count_hits(best_sellers, test_purchases, "best_seller_hits"))
    )
    publish_with_metrics(
        store,
        RECOMMENDATIONS,
        recommendations_part,
        dict(metrics.collect()),
        Replace(TASTES, rankings_part),
    )
    return store.read(RECOMMENDATIONS)
