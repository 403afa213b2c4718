"""Offers for the festival against their defining properties."""

import collections

from batchcraft.plans.recommendations import recommend_festival_items
from batchcraft.sources.tables import read_table


def test_offers(spark, sf001, tmp_path):
    target = f"file://{tmp_path}/offers"
    offers = collections.defaultdict(dict)
    for r in recommend_festival_items(spark, sf001, target).collect():
        offers[r.user_id][r["rank"]] = r.item_id
    past = read_table(spark, sf001, "user_log").where("month < 11 or (month = 11 and day < 11)").select("user_id", "item_id", "action").collect()
    bought = collections.defaultdict(set)
    for r in past:
        bought[r.user_id] |= {r.item_id} if r.action == 2 else set()
    items = {r.item_id for r in past}
    assert set(offers) == {r.user_id for r in past}
    for user, ranked in offers.items():
        assert set(ranked) == set(range(1, 11)) and len(set(ranked.values())) == 10
        assert set(ranked.values()) <= items - bought[user]
    # Best-sellers, counted by hand.
    sold = collections.Counter(r.item_id for r in past if r.action == 2)
    order = sorted(items, key=lambda i: (-sold[i], i))
    day = {(r.user_id, r.item_id) for r in read_table(spark, sf001, "user_log").where("month = 11 and day = 11 and action = 2").collect()}
    best = sum((user, i) in day for user in offers for i in [i for i in order[:500] if i not in bought[user]][:10])
    hits = {r.offers: r.hits for r in spark.read.parquet(f"{target}/hits").collect()}
    assert hits == {"best_sellers": best, "learned": sum((user, i) in day for user, ranked in offers.items() for i in ranked.values())}
