"""Catalog pages: which bodies count, and the price history they give."""

from __future__ import annotations

from datetime import datetime

from farebox.plans.prices import product_price_history
from farebox.sources import feeds

PAGES = "doc_id bigint, fetched_at timestamp, body string"


def test_only_single_json_objects_are_pages(spark):
    page = '{"products": [{"id": 1, "price": 2.5}], "total": 1}'
    # Made-up damage: cut short, followed by other text, doubled, in single quotes.
    bodies = [page, page[:-1], page[:30], page + " x", page + page, f"{page},{page}", page.replace('"', "'"), "", None, "[]", "{}"]
    pages = spark.createDataFrame([(i, None, body) for i, body in enumerate(bodies)], PAGES)
    assert [(r.doc_id, r.position, r.record["price"]) for r in feeds.explode_records(pages, keep=("doc_id",)).collect()] == [(0, 0, "2.5")]


def test_price_history_joins_equal_prices_and_reopens_old_ones(spark):
    def page(doc_id, day, *products):
        listed = ", ".join(f'{{"id": {i}, "price": {p}}}' for i, p in products)
        return doc_id, datetime(2024, 2, day), f'{{"products": [{listed}]}}'

    pages = [page(5, 4, (1, 20)), page(1, 1, (1, 19.9), (2, 5)), page(2, 2, (1, '"19.90"'), (2, "null"), ('"x"', 1)),
             page(4, 3, (1, 7), (1, 20)), page(3, 3, (1, 8)), page(6, 5, (1, 19.9)), page(7, 6)]
    found = product_price_history(spark.createDataFrame(pages, PAGES)).orderBy("product_id", "valid_from").collect()
    assert [(r.product_id, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        (1, 19.9, 1, 3), (1, 20.0, 3, 5), (1, 19.9, 5, None), (2, 5.0, 1, None)]
