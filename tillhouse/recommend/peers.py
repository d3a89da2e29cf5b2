"""User-based collaborative filtering. A person's peers are the others who bought at least one of the same products.

A candidate is a known product that a peer bought and the person didn't. Candidates are ranked by how many peers
bought them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tillhouse.functions.arithmetic import rounded_ratio
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import IdEncoder
from tillhouse.operators.ranking import top_ranked
from tillhouse.recommend.peer_tallies import top_peer_candidates
from tillhouse.schema import PERSON
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop, Source
from tillhouse.sources.store import Replace, Store

RECOMMENDATIONS = "customer_recommendations"


def bought_units(shop: Shop) -> DataFrame:
    """Join order items to their orders and customers, keeping only known customers."""
    return lookup_join(
        shop["order_items"], shop.with_customers(shop["shop_orders"]), "order_id"
    )


def encoded_units(
    shop: Shop, person_encoder: IdEncoder, product_encoder: IdEncoder
) -> DataFrame:
    """Return ``bought_units`` with integer-encoded person and product ids."""
    return product_encoder.encode(
        bought_units(
            shop.with_tables(customers=person_encoder.encode(shop["customers"]))
        )
    )


def _count_units(order_items: DataFrame) -> DataFrame:
    return materialize(
        order_items.groupBy(PERSON, "product_id").agg(count("*").alias("units"))
    )


def purchases(shop: Shop) -> DataFrame:
    """Count the ``units`` bought per person and product, and materialize the result."""
    return _count_units(bought_units(shop))


def _peer_columns() -> list[Column]:
    mean_units = rounded_ratio("units", "peers", 2).cast("double")
    return [
        col("peers").alias("co_customer_count"),
        mean_units.alias("avg_peer_purchase"),
    ]


def find_most_frequent_buyer(shop: Shop) -> str | None:
    """Return the person with the most non-empty orders."""
    orders = shop.with_customers(shop["shop_orders"]).join(
        shop["order_items"].select("order_id").distinct(), "order_id", "left_semi"
    )
    top_buyer = orders.groupBy(PERSON).count().orderBy(desc("count"), PERSON).first()
    return top_buyer and top_buyer[PERSON]


def customer_recommendations_lookup(
    spark: SparkSession, source: Source, person: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the top candidates for one ``person``, defaulting to the person with the most orders."""
    shop = Shop.open(spark, source)
    target_person = lit(
        find_most_frequent_buyer(shop) if person is None else person
    ).cast("string")
    all_purchases = shop.shared(purchases)
    purchased_products = all_purchases.filter(col(PERSON) == target_person).select(
        "product_id"
    )
    peers = (
        lookup_join(all_purchases, purchased_products, "product_id", "left_semi")
        .select(PERSON)
        .distinct()
    )
    candidates = (
        lookup_join(all_purchases, peers, PERSON, "left_semi")
        .groupBy("product_id")
        .agg(count("*").alias("peers"), F.sum("units").alias("units"))
        .join(purchased_products, "product_id", "left_anti")
    )
    ranked = top_ranked(
        candidates.join(shop.catalog, "product_id"),
        limit,
        [desc("peers"), "product_id"],
    )
    return ranked.select(
        target_person.alias(PERSON), "rank", "product_id", "category", *_peer_columns()
    )


def customer_recommendations_all(
    spark: SparkSession, source: Source, output_dir: str | None = None, limit: int = 5
) -> DataFrame:
    """Publish every buyer's top candidates, each with its peer count and mean units per peer."""
    shop = Shop.open(spark, source)
    store = Store.for_job(spark, output_dir, "peer-recommendations")
    person_encoder = IdEncoder.of(shop["customers"], PERSON)
    product_encoder = IdEncoder.of(shop["order_items"], "product_id", in_order=True)
    known_products = product_encoder.encode(
        shop["products"].select("product_id")
    ).dropna()
    ranked = top_peer_candidates(
        _count_units(encoded_units(shop, person_encoder, product_encoder)),
        known_products,
        limit,
    )
    ranked = person_encoder.decode(product_encoder.decode(ranked))
    store.publish(
        Replace(
            RECOMMENDATIONS,
            ranked.select(PERSON, "rank", "product_id", *_peer_columns()),
        )
    )
    return store.read(RECOMMENDATIONS)
