"""Exact peer counts for every person's candidate products, without enumerating all pairs of peers.

Enumerating them would be quadratic in the buyers of every best seller. Instead, persons with the same set of products
are deduplicated into one weighted *owner*, each product has one shared *list* of what its owners also bought, and an
owner's counts are computed as a signed sum of lists, the owner's *terms*:

- The list of each product the owner bought has coefficient 1.
- A peer who shares several products must be counted only in the list of the most popular one. Inclusion-exclusion over
  the lists of product *sets* subtracts the duplicates. The number of sets per owner and product is bounded by using
  only a *head* of the product's more popular partners. A typical purchase history fits entirely in the head.
- Peers that overlap a large history only outside its heads, through its rarest pairs, are subtracted individually.
- A history that is large relative to a set's owner count is excluded from that set's list. The set's other owners read
  that history's own list instead.
- Wholesalers have separate lists, because including one here would be quadratic in its number of products.

Products are encoded as an integer ``item`` that preserves id order. A list id is an array: either the items that all
its owners bought, or -1 followed by its owners.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_prepend,
    arrays_overlap,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import flag_matches, lookup_join, many_to_many_join
from tillhouse.operators.leaders import (
    CANDIDATE_KEYS,
    as_runs,
    top_items_per_owner,
    leading_items,
)
from tillhouse.operators.ranking import number_rows
from tillhouse.schema import LONG, PERSON
from tillhouse.session import materialize, materialize_all

# Owners with at most this many distinct products are never treated as wholesalers.
SHOPPER_PRODUCTS = 1000
# Target number of wholesalers per group. A group has one list per combination that occurs as some owner's peers.
GROUPED_WHOLESALERS = 8
# Head length is capped so that subset count times the owner's product count fits HEAD_ROWS, with a floor of MIN_HEAD.
HEAD_ROWS = 2048
MIN_HEAD = 3
# Minimum number of a list's readers with the same head (a "crowd") that justifies a dedicated version of the list.
CROWD = 1000
# Approximate cost of one extra term for a reader, measured in list entries.
TERM_ENTRIES = 4
# Target number of list entries per shard row, and maximum number of candidates per probe row.
SHARD_ENTRIES = 512
# Join tile size: one task joins this many of an owner's candidate rows with this many of their terms.
PROBE_TILE_ROWS = 64

_ENTRY_KEYS = ["list", "item"]
_HOLDING_KEYS = ["owner", "product"]


def _sum_purchases(purchases: DataFrame, *keys: str) -> DataFrame:
    return purchases.groupBy(*keys).agg(
        F.sum("value").alias("value"), F.sum("units").alias("units")
    )


def _set_list_id(partners: Column | str | None = None) -> Column:
    items = (
        array("product")
        if partners is None
        else array_prepend(partners, col("product"))
    )
    return items.cast("array<long>").alias("list")


def _owner_list_id(owners: Column) -> Column:
    return array_prepend(owners, lit(-1).cast(LONG)).alias("list")


def _join_member_purchases(members: DataFrame, purchases: DataFrame) -> DataFrame:
    known_purchases = purchases.filter("known").select(
        *CANDIDATE_KEYS, "value", "units"
    )
    return many_to_many_join(members.select("list", "owner"), known_purchases, "owner")


def _build_list_entries(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Aggregate the members' purchases of known products per ``list`` and item."""
    return _sum_purchases(_join_member_purchases(members, purchases), *_ENTRY_KEYS)


def _build_correction_entries(members: DataFrame, purchases: DataFrame) -> DataFrame:
    """Like ``_build_list_entries``, but exclude a set's own products, which all its readers already bought."""
    is_in_set = (col("list")[0] >= 0) & array_contains("list", col("item"))
    return _sum_purchases(
        _join_member_purchases(members, purchases).filter(~is_in_set), *_ENTRY_KEYS
    )


def _co_purchase_pairs(purchases: DataFrame) -> DataFrame:
    """Return each pair of an owner's products once, with the less popular as ``product`` and the other as ``item``."""
    base = purchases.select(
        *CANDIDATE_KEYS, "breadth", "value", "units", "known", "buyers"
    )
    renames = {
        "item": "product",
        "units": "product_units",
        "known": "product_known",
        "buyers": "product_buyers",
    }
    pairs = many_to_many_join(
        base.drop("value").withColumnsRenamed(renames), base.drop("breadth"), "owner"
    )
    is_more_popular = struct("buyers", "item") > struct("product_buyers", "product")
    return pairs.filter(is_more_popular).drop("buyers", "product_buyers")


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """Sum the purchases of each product pair and count its ``owners``."""
    sums = [F.sum(name).alias(name) for name in ("value", "units", "product_units")]
    return pairs.groupBy("product", "item", "known", "product_known").agg(
        *sums, count("*").alias("owners")
    )


def _product_lists(partners: DataFrame) -> DataFrame:
    """Build each product's list of co-purchased known products. A pair contributes to both products' lists."""
    mirrored = stack(
        lit(2),
        "product",
        "item",
        "known",
        "units",
        "item",
        "product",
        "product_known",
        "product_units",
    )
    entries = partners.select(
        "value", mirrored.alias("product", "item", "known", "units")
    )
    return entries.filter("known").select(_set_list_id(), "item", "value", "units")


def _holdings(pairs: DataFrame, partners: DataFrame) -> DataFrame:
    """Collect the more popular partners per owner and product, keeping only pairs with more than one owner.

    The most frequent partners form the ``head``, and the rest form the ``tail``.
    """
    shared_pairs = partners.filter(col("owners") > 1).select(
        "product", "item", "owners"
    )
    head_size = greatest(floor(log2(HEAD_ROWS / col("breadth"))), lit(MIN_HEAD)).cast(
        "int"
    )
    return (
        lookup_join(pairs, shared_pairs, ["product", "item"])
        .groupBy(*_HOLDING_KEYS, "breadth")
        .agg(
            sort_array(collect_list(struct("owners", "item")), asc=False)["item"].alias(
                "partners"
            )
        )
        .withColumn("head", sort_array(F.slice("partners", 1, head_size)))
        .select(
            *_HOLDING_KEYS,
            "breadth",
            "head",
            F.slice("partners", head_size + 1, size("partners")).alias("tail"),
        )
    )


def _expand_subsets(holdings: DataFrame, smallest: int) -> DataFrame:
    """Explode each head into subsets, adding the ``list`` id of product plus subset and its coefficient ``times``."""
    masks = sequence(lit(smallest), expr("shiftleft(1, size(head))") - 1)
    subset = F.filter("head", lambda _, index: getbit("mask", index) == 1)
    sign = (1 - 2 * (bit_count("mask") % 2)).alias("times")
    return holdings.withColumn("mask", explode(masks)).select(
        *holdings.columns, _set_list_id(subset), sign
    )


def _set_terms(holdings: DataFrame) -> DataFrame:
    """Build the terms that deduplicate peers whose head overlaps the owner's. Single-owner sets need no term.

    ``is_apart`` excludes an owner from a list if their entries would cost more than one extra term per reader. Lists
    that a crowd may read stay complete, because the crowd's version of a list is derived from them.
    """
    terms = _expand_subsets(holdings, smallest=1).select(
        "owner", "list", "times", "breadth"
    )
    shared_terms = lookup_join(
        terms, terms.groupBy("list").count().filter(col("count") > 1), "list"
    )
    is_excluded = (col("breadth") > TERM_ENTRIES * col("count")) & (
        col("count") < CROWD
    )
    return shared_terms.select("owner", "list", "times", is_excluded.alias("is_apart"))


def _excluded_peer_terms(set_terms: DataFrame) -> DataFrame:
    """Build one correction term per peer excluded from the owner's set lists, summed over the sets they share."""
    excluded_peers = set_terms.filter("is_apart").select(
        "list", col("owner").alias("peer")
    )
    return (
        lookup_join(set_terms, excluded_peers, "list")
        .filter(col("owner") != col("peer"))
        .groupBy("owner", _owner_list_id(array("peer")))
        .agg(F.sum("times").alias("times"))
        .filter(col("times") != 0)
    )


def _peer_terms(holdings: DataFrame) -> DataFrame:
    """Build the terms that deduplicate peers who share a partner with the owner but have a disjoint head."""
    tail_pairs = holdings.select("product", explode("tail").alias("item")).distinct()
    all_pairs = holdings.select(
        *_HOLDING_KEYS,
        "head",
        posexplode(concat("head", "tail")).alias("place", "item"),
    )
    matched_pairs = materialize(
        lookup_join(all_pairs, tail_pairs, ["product", "item"], "left_semi")
    )
    tail_rows = matched_pairs.filter(col("place") >= size("head")).drop("place")
    peers = matched_pairs.drop("place").withColumnsRenamed(
        {"owner": "peer", "head": "peer_head"}
    )
    mirrored = array(
        struct("owner", "peer"),
        struct(col("peer").alias("owner"), col("owner").alias("peer")),
    )
    return (
        many_to_many_join(tail_rows, peers, ["product", "item"])
        .filter(~arrays_overlap("head", "peer_head"))
        .select("product", inline(mirrored))
        .distinct()
        .groupBy("owner", _owner_list_id(array("peer")))
        .agg((-count("*")).alias("times"))
    )


def _explode_list_owners(terms: DataFrame) -> DataFrame:
    lists = terms.select("list").distinct()
    return lists.withColumn("owner", explode(F.slice("list", 2, size("list"))))


def _shard_of(item: Column) -> Column:
    return pmod(xxhash64(item), col("shards"))


def _with_shard_counts(rows: DataFrame, shard_counts: DataFrame) -> DataFrame:
    return lookup_join(rows, shard_counts, "list", "left").fillna({"shards": 1})


def _shard_lists(entries: DataFrame) -> DataFrame:
    """Pack each list into one row per ``shard``, with parallel ``items``, ``value`` and ``units`` arrays."""
    partitioned = entries.withColumn("shard", _shard_of(col("item"))).repartition(
        "list", "shard"
    )
    sorted_entries = sort_array(collect_list(struct("value", "units", "item")))
    packed = partitioned.groupBy("list", "shard").agg(sorted_entries.alias("entries"))
    return packed.select(
        "list",
        "shard",
        col("entries.item").alias("items"),
        "entries.value",
        "entries.units",
    )


def _upper_bound_lists(shards: DataFrame, other_lists: list[DataFrame]) -> DataFrame:
    """Build the lists to search for candidates. Product lists stay sharded so that whole shards can be pruned."""
    product_shards = shards.filter(size("list") == 1).withColumnRenamed(
        "value", "values"
    )
    # Hash the list ids: numbers sort and join faster than arrays. A hash collision still yields a valid upper bound.
    return union_all(map(as_runs, [product_shards, *other_lists])).withColumn(
        "list", xxhash64("list")
    )


def _score_candidates(
    terms: DataFrame, shards: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute exact candidate totals. Most candidates are in few of their owner's lists, so probes are batched."""
    block = floor(
        row_number().over(Window.partitionBy("owner").orderBy("item")) / SHARD_ENTRIES
    )
    blocks = (
        candidates.withColumn("block", block)
        .groupBy("owner", "block")
        .agg(collect_list("item").alias("asked"))
    )
    shard_candidates = F.filter("asked", lambda item: _shard_of(item) == col("shard"))
    probes = (
        many_to_many_join(
            materialize(blocks.drop("block")), terms, "owner", PROBE_TILE_ROWS
        )
        .withColumn("shard", explode(array_distinct(transform("asked", _shard_of))))
        .select("list", "shard", "times", "owner", shard_candidates.alias("asked"))
    )
    probed_shards = lookup_join(probes, shards, ["list", "shard"])
    matches = probed_shards.withColumn(
        "item", explode(array_intersect("items", "asked"))
    )
    position = array_position("items", col("item")).cast("int")
    weighted_amounts = {
        name: element_at(name, position) * col("times") for name in ("value", "units")
    }
    return _sum_purchases(matches.withColumns(weighted_amounts), *CANDIDATE_KEYS)


def _crowd_lists(crowds: DataFrame, entries: DataFrame) -> DataFrame:
    """Build each crowd's version of its product list, excluding peers whose heads overlap the crowd's.

    The candidate search uses a sum of lists as an upper bound. The full lists of co-purchased best sellers all
    count the same peers, so their sum would be too loose to prune any candidate.
    """
    return (
        many_to_many_join(_expand_subsets(crowds, smallest=0), entries, "list")
        .groupBy(_set_list_id("head"), "item")
        .agg(F.sum(col("value") * col("times")).alias("value"))
        .filter((col("value") > 0) & ~array_contains("list", col("item")))
    )


def _process_wholesalers(
    purchases: DataFrame, num_wholesalers: int, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the wholesaler lists that each regular shopper reads, and the wholesalers' own top candidates."""
    owned = purchases.filter("is_wholesaler").select(*CANDIDATE_KEYS)
    overlaps = many_to_many_join(
        purchases.select(*CANDIDATE_KEYS, "breadth", "is_wholesaler"),
        owned.toDF("peer", "item"),
        "item",
    )
    peer_pairs = materialize(overlaps.drop("item").distinct())
    bucket = pmod(
        xxhash64("peer"), lit(math.ceil(num_wholesalers / GROUPED_WHOLESALERS))
    )
    by_bucket = peer_pairs.filter(~col("is_wholesaler")).groupBy(
        "owner", "breadth", bucket
    )
    readers = by_bucket.agg(_owner_list_id(sort_array(collect_list("peer")))).select(
        "owner", "list", "breadth"
    )
    totals = _build_list_entries(
        peer_pairs.withColumnRenamed("peer", "list"), purchases
    ).withColumnRenamed("list", "owner")
    return materialize(readers), top_items_per_owner(
        totals.join(owned, CANDIDATE_KEYS, "left_anti"), limit
    )


def _find_top_candidates(
    purchases: DataFrame, num_wholesalers: int, limit: int
) -> DataFrame:
    retail_purchases = purchases.filter(~col("is_wholesaler"))
    pairs = materialize(_co_purchase_pairs(retail_purchases.filter(col("breadth") > 1)))
    partners = materialize(_aggregate_pairs(pairs))
    holdings = materialize(_holdings(pairs, partners))
    frequent_heads = (
        holdings.groupBy("product", "head")
        .count()
        .filter(col("count") >= CROWD)
        .drop("count")
    )
    set_terms, peer_terms, crowds = materialize_all(
        _set_terms(holdings), _peer_terms(holdings), frequent_heads
    )

    owner_products = retail_purchases.withColumnRenamed("item", "product")
    readers = owner_products.select("owner", _set_list_id(), "breadth")
    crowd_members = lookup_join(
        holdings.drop("breadth"), crowds, ["product", "head"], "left_semi"
    )
    bound_list_id = _set_list_id(coalesce("head", array().cast("array<int>")))
    bound_readers = owner_products.join(crowd_members, _HOLDING_KEYS, "left").select(
        "owner", bound_list_id, "breadth"
    )
    other_lists, results = [], []
    if num_wholesalers:
        wholesaler_readers, wholesaler_top = _process_wholesalers(
            purchases, num_wholesalers, limit
        )
        readers = readers.unionByName(wholesaler_readers)
        bound_readers = bound_readers.unionByName(wholesaler_readers)
        other_lists = [
            materialize(
                _build_list_entries(_explode_list_owners(wholesaler_readers), purchases)
            )
        ]
        results = [wholesaler_top]

    peer_terms = peer_terms.unionByName(materialize(_excluded_peer_terms(set_terms)))
    members = (
        set_terms.filter(~col("is_apart"))
        .select("list", "owner")
        .unionByName(_explode_list_owners(peer_terms))
    )
    entries = union_all(
        [
            _product_lists(partners),
            *other_lists,
            materialize(_build_correction_entries(members, retail_purchases)),
        ]
    )
    shard_counts = entries.groupBy("list").agg(
        ceil(count("*") / SHARD_ENTRIES).alias("shards")
    )
    long_lists = materialize(shard_counts.filter(col("shards") > 1))
    base_terms = readers.select("owner", "list", lit(1).alias("times"))
    terms = union_all([base_terms, set_terms.drop("is_apart"), peer_terms])
    terms, shards = materialize_all(
        _with_shard_counts(terms, long_lists),
        _shard_lists(_with_shard_counts(entries, long_lists)),
    )
    if not crowds.isEmpty():
        other_lists.append(materialize(_crowd_lists(crowds, entries)))
    bounds = _upper_bound_lists(shards, other_lists)
    bound_readers = bound_readers.withColumn(
        "list", xxhash64("list")
    ).withColumnRenamed("breadth", "exclusions")
    score_fn = partial(_score_candidates, terms, shards)
    return union_all(
        [
            leading_items(
                bounds,
                bound_readers,
                retail_purchases.select(*CANDIDATE_KEYS),
                score_fn,
                limit,
            ),
            *results,
        ]
    )


def top_peer_candidates(
    purchases: DataFrame, known_products: DataFrame, limit: int
) -> DataFrame:
    """Return each person's top ``limit`` candidates with ``rank``, ``product_id``, ``peers`` and ``units``.

    ``purchases`` has the ``units`` per person and product. It is read several times, so it should be materialized.
    """
    buyer_counts = flag_matches(
        purchases.groupBy("product_id").agg(count("*").alias("buyers")),
        known_products,
        "known",
    )
    # Match identical product sets by a 128-bit hash, to avoid collecting a whole purchase history into one row.
    signature = struct(
        *[bit_xor(xxhash64(lit(seed), "product_id")) for seed in range(2)]
    ).alias("signature")
    products, persons = materialize_all(
        number_rows(buyer_counts, ["product_id"], "item").withColumn(
            "item", col("item").cast("int")
        ),
        purchases.groupBy(PERSON).agg(signature, count("*").alias("breadth")),
    )
    signature_counts = persons.groupBy("signature", "breadth").agg(
        count("*").alias("value")
    )
    owners = materialize(
        signature_counts.withColumn("owner", monotonically_increasing_id())
    )
    # Above this breadth, an owner's product pairs would outnumber a full list of their peers.
    is_wholesaler = col("breadth") > max(SHOPPER_PRODUCTS, math.isqrt(owners.count()))

    persons = materialize(
        lookup_join(persons.drop("breadth"), owners, "signature").select(
            PERSON, "owner"
        )
    )
    units = (
        lookup_join(purchases, persons, PERSON)
        .groupBy("owner", "product_id")
        .agg(F.sum("units").alias("units"))
    )
    owner_purchases = lookup_join(
        lookup_join(units, products, "product_id"), owners, "owner"
    ).drop("signature", "product_id")
    owner_purchases = materialize(
        owner_purchases.withColumn("is_wholesaler", is_wholesaler)
    )
    top_candidates = _find_top_candidates(
        owner_purchases, owners.filter(is_wholesaler).count(), limit
    )

    suggestions = lookup_join(top_candidates, products, "item").withColumnRenamed(
        "value", "peers"
    )
    return lookup_join(persons, suggestions, "owner").select(
        PERSON, "rank", "product_id", "peers", "units"
    )
