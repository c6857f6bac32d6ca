"""Tests for search pages, detail responses and area trees. Malformed bodies are synthetic."""

import pytest

from jobmarket.ingest import areas, crawls, listings, responses
from jobmarket.schemas import AREA_TREES, DETAIL_RESPONSES, POSTINGS, SEARCH_PAGES
from tests.builders import (
    timestamp_at,
    make_df,
    money,
    page,
    response,
    snapshot,
    collect_sorted,
)

OUTCOMES = {
    '{"id": "1"}': "accepted",
    ' {"extra": [1], "id": 12, "salary": null} ': "accepted",
    '{"id": "1", "salary": {"from": null, "to": 1e3}}': "accepted",
    '{"id": "1", "key_skills": [null, {}]}': "accepted",
    None: "empty",
    "": "empty",
    "{}": "no_id",
    '{"id": 1.0}': "no_id",
    '{"id": "-1"}': "no_id",
    '{"id": true}': "no_id",
    " ": "malformed",
    "null": "malformed",
    "[]": "malformed",
    '[{"id": "1"}]': "malformed",
    "<html></html>": "malformed",
    '{"id": "1", "name": "cut o': "malformed",
    '{"id": "1"} and more': "malformed",
    '{"id": "1"},{"id": "2"}': "malformed",
    '{"id": "1"}]}': "malformed",
    '{"id": "1"}],"closed":true}<html>': "malformed",
    '{"id": "1"}],"other":[1': "malformed",
    '{"id": "1", "unread": ' + "[" * 3000 + '"]\\""' + "]" * 3000 + "}": "accepted",
    '{"id": "1", "unread": ' + "[" * 3000 + "1 2" + "]" * 3000 + "}": "malformed",
    '{"id": "1", "unread": ' + "[" * 3000 + "]" * 2999 + "}": "malformed",
    '{"id": "1", "key_skills": [' + "{}," * 3000 + "{}]}": "accepted",
    "{'id': '1'}": "malformed",
    '{"id": "1", "employer": "Acme"}': "malformed",
    '{"id": "1", "area": []}': "malformed",
    '{"id": "1", "key_skills": "sql"}': "malformed",
    '{"id": "1", "key_skills": {"name": "sql"}}': "malformed",
    '{"id": "1", "key_skills": ["sql"]}': "malformed",
    '{"id": "1", "salary": {"from": "by agreement"}}': "malformed",
    '{"id": "1", "salary": {"to": "500"}}': "malformed",
    '{"id": "1", "salary": {"to": NaN}}': "malformed",
}


def scan_response_rows(spark, rows):
    return responses.parse_responses(make_df(spark, DETAIL_RESPONSES, rows))


def test_classifies_every_response_and_preserves_rejected_bodies(spark):
    result = scan_response_rows(
        spark, [response(seq, 1, "1", body) for seq, body in enumerate(OUTCOMES)]
    )
    outcomes = [outcome for _, outcome in collect_sorted(result, "seq", "outcome")]
    assert dict(zip(OUTCOMES, outcomes)) == OUTCOMES
    assert dict(collect_sorted(responses.get_rejected(result), "body", "reason")) == {
        body: outcome for body, outcome in OUTCOMES.items() if outcome != "accepted"
    }


def test_ignores_valid_body_of_failed_request(spark):
    rows = [
        response(n, 1, "1", {"id": "1"}, http_status=s)
        for n, s in enumerate([404, None])
    ]
    result = scan_response_rows(spark, rows)
    assert (
        collect_sorted(result, "outcome", "h_id", "document")
        == [("failed", None, None)] * 2
    )


def test_accepted_documents_match_postings_schema(spark):
    body = {
        "id": "5",
        "salary": {"from": 1234567890123456, "to": 0.1, "currency": "UZS"},
    }
    documents = responses.get_accepted(
        scan_response_rows(spark, [response(1, 1, "5", body)])
    )
    assert (
        documents.select(POSTINGS.columns).dtypes == make_df(spark, POSTINGS, []).dtypes
    )
    assert documents.first().salary == (money(1234567890123456), money(0.1), "UZS")


def test_preserves_raw_body_on_amount_overflow(spark):
    bodies = [
        f'{{"id": "1", "salary": {{"to": {amount}}}}}' for amount in (10**17, 5, "null")
    ]
    result = scan_response_rows(
        spark, [response(seq, 1, "1", body) for seq, body in enumerate(bodies)]
    )
    errors = responses.get_error_records(result)
    accepted = responses.get_accepted(result)
    assert collect_sorted(errors, "reason", "body") == [("amount_too_large", bodies[0])]
    assert collect_sorted(accepted, "seq", "body") == [
        (0, bodies[0]),
        (1, None),
        (2, None),
    ]


def test_computes_crawl_cutoffs_and_stop_reasons(spark):
    def make_crawl(crawl_id, *overrides, **limits):
        rest = [
            {**page(n, crawl_id, n, ["1"]), **fields}
            for n, fields in enumerate(overrides, 1)
        ]
        return [page(0, crawl_id, 0, ["1"], **limits), *rest]

    rows = [
        *make_crawl(1, {}, {}, pages=2),
        *make_crawl(2, {}),
        *make_crawl(3, {}, {}, pages=2, max_pages=2),
        *make_crawl(4, {}, pages=4, max_pages=0),
        *make_crawl(5, {}, {"items": []}, {}, pages=4),
        *make_crawl(6, {}, {"http_status": 503}, {}, pages=4),
        *make_crawl(7, {}, {"page": 3}, pages=4),
        page(1, 8, 1, ["1"], pages=4),
    ]
    assert collect_sorted(
        listings.compute_crawl_cutoffs(make_df(spark, SEARCH_PAGES, rows))
    ) == [
        (1, 2, "complete"),
        (2, 1, "complete"),
        (3, 2, "capped"),
        (4, 1, "capped"),
        (5, 2, "empty"),
        (6, 2, "failed"),
        (7, 2, "missing"),
        (8, 0, "missing"),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_numbers_listings_across_blocks_until_first_missing_page(spark):
    gap = 3 * listings.PAGES_PER_BLOCK
    rows = [
        page(n, 1, n, [str(n), None, "again"], pages=999)
        for n in range(gap + 9)
        if n != gap
    ]
    pages = listings.get_valid_pages(make_df(spark, SEARCH_PAGES, rows))
    ids = [id for n in range(gap) for id in (str(n), "again")]
    assert collect_sorted(
        listings.get_ordered_listings(pages), "list_order", "vacancy_id", "is_first"
    ) == [(n + 1, id, ids.index(id) == n) for n, id in enumerate(ids)]


def test_matches_listing_to_first_successful_retry_in_same_crawl(spark):
    pages = make_df(spark, SEARCH_PAGES, [page(1, 1, 0, ["10", "20", "30"])])
    response_rows = [
        response(1, 1, "10", None, http_status=500),
        response(2, 1, "10", {"id": "11"}),
        response(3, 1, "10", {"id": "12"}),
        response(4, 1, "20", "{}"),
        response(5, 2, "30", {"id": "30"}),
    ]
    matches = crawls.match_listings(pages, scan_response_rows(spark, response_rows))
    assert collect_sorted(matches, "vacancy_id", "status", "detail_seq", "h_id") == [
        ("10", "found", 2, 11),
        ("20", "rejected", None, None),
        ("30", "missing", None, None),
    ]


def test_deduplicates_documents_by_listing_order_not_fetch_order(spark):
    pages = make_df(
        spark, SEARCH_PAGES, [page(1, 1, 0, ["b", "a"]), page(2, 2, 0, ["a"])]
    )
    keys = [(2, "a"), (1, "a"), (1, "b")]
    parsed = scan_response_rows(
        spark,
        [response(n, *key, {"id": "5", "name": str(n)}) for n, key in enumerate(keys)],
    )
    documents = crawls.get_first_documents(crawls.match_listings(pages, parsed), parsed)
    assert collect_sorted(documents, "h_id", "name") == [(5, "2")]


def test_lifetimes_count_utc_days_in_any_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tashkent"})
    rows = [
        page(1, 1, 0, ["a"], fetched_at=timestamp_at(hours=23)),
        page(2, 2, 7, ["a", "a"], fetched_at=timestamp_at(hours=25)),
        page(3, 3, 0, ["b"], fetched_at=timestamp_at(days=4, hours=22)),
    ]
    lifetimes = listings.compute_lifetimes(make_df(spark, SEARCH_PAGES, rows))
    assert collect_sorted(
        lifetimes, "vacancy_id", "days_listed", "n_crawls", "days_unseen"
    ) == [
        ("a", 2, 2, 3),
        ("b", 1, 1, 0),
    ]


def test_find_area_searches_depth_first(spark):
    area_tree = [
        {"id": "1", "areas": [], "items": [{"id": "2", "name": "Little UZBEKISTAN"}]},
        {"id": "3", "name": "Uzbekistan"},
    ]
    trees = make_df(spark, AREA_TREES, [snapshot(1, area_tree), snapshot(2, "[{")])
    matches = areas.find_area(trees)
    assert collect_sorted(matches) == [
        (1, "2", "Little UZBEKISTAN", 1),
        (2, None, None, None),
    ]


def test_flatten_ignores_session_recursion_limits(spark, configure):
    configure(
        {"spark.sql.cteRecursionLevelLimit": "3", "spark.sql.cteRecursionRowLimit": "3"}
    )
    area_tree = []
    for depth in reversed(range(8)):
        area_tree = [{"id": str(depth), "areas": "none", "items": area_tree}]
    nodes = areas.flatten(make_df(spark, AREA_TREES, [snapshot(1, area_tree)]))
    expected = [(depth + 1, str(depth), depth) for depth in range(8)]
    assert collect_sorted(nodes, "visit_order", "area_id", "depth") == expected


def test_area_tree_can_exceed_json_parser_nesting_limit(spark):
    levels = 1200
    prefix = "".join(f'[{{"id": "{depth}", "areas": ' for depth in range(levels))
    body = prefix + '[{"name": "Uzbekistan"}]' + "}]" * levels
    trees = make_df(
        spark,
        AREA_TREES,
        [snapshot(1, [{}]), snapshot(2, body), snapshot(3, body[:-1])],
    )
    nodes = collect_sorted(
        areas.get_latest_areas(trees), "visit_order", "depth", "parent_id"
    )
    assert nodes[1:] == [
        (depth + 1, depth, str(depth - 1)) for depth in range(1, levels + 1)
    ]
    matches = areas.find_area(trees)
    assert collect_sorted(matches, "snapshot_id", "depth") == [
        (1, None),
        (2, levels),
        (3, None),
    ]


def test_flatten_keeps_non_object_children_in_order_and_skips_malformed_bodies(spark):
    ignored = [{"id": "never", "areas": [{"id": "nor this"}, None]}]
    child = {"id": "b", "name": '"}]', "areas": [None, {"id": "c"}, 7]}
    child |= {"items": ignored, "unread": ignored}
    malformed = [
        '[{"id":"1"}]],"closed":true}',
        '[{"id":"1"}],[2]',
        '[{"areas":[{"id":}]}]',
        "{}",
        "",
    ]
    bodies = [
        ["text", {"id": "a", "items": [child, ignored]}, None, {"id": "d"}],
        *malformed,
    ]
    trees = make_df(
        spark, AREA_TREES, [snapshot(*entry) for entry in enumerate(bodies)]
    )
    nodes = collect_sorted(areas.flatten(trees), "visit_order", "area_id", "depth")
    traversal = [(area_id or "-", depth) for _, area_id, depth in nodes]
    assert traversal == list(zip("-ab-c---d", [0, 0, 1, 2, 2, 2, 1, 0, 0]))
