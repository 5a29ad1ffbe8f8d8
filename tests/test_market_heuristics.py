"""Tests for alias resolution, phantom stock and recommendations on known and held-out data."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from partdemand.operators import recommendations
from partdemand.operators.aliases import resolve_manufacturer_aliases
from partdemand.operators.brokers import stock_lists
from partdemand.operators.offers import clean_offers, current_offers
from partdemand.operators.phantom import flag_phantom_stock
from partdemand.operators.recommendations import SMOOTHING, peer_groups, recommend_parts
from partdemand.operators.scoring import is_hot, compute_ratings
from partdemand.operators.supply import get_latest_suppliers
from partdemand.plans import market
from partdemand.plans.shared_sql import OFFERS
from partdemand.sources.tables import Tables
from tests.support import NOON, TODAY, assert_same_rows, at, connect_duckdb, make_df


def test_each_alias_resolution_method(spark):
    registered = [
        "Acme Präzision, Inc.",
        "ACME PRÄZISION, INC.",
        "Borel Labs",
        "Boreas Micro",
        "",
    ]
    suppliers = {"b": "Borel Labs", "c": "Corvin Parts"}
    cases = {
        ("Borel Labs", "x"): ("Borel Labs", "exact"),
        ("acme prazision", "b"): ("Acme Präzision, Inc.", "normalized"),
        ("Boreas Micro (see note:\nold lot)", "x"): ("Boreas Micro", "annotated"),
        ("ACM", "x"): ("Acme Präzision, Inc.", "abbreviated"),
        ("B.M.", "x"): ("Boreas Micro", "abbreviated"),
        ("BORE", "b"): ("Borel Labs", "abbreviated"),
        ("Bor", "x"): (None, "ambiguous"),
        ("Corvin", "c"): (None, "unregistered"),
        ("Nobody", "b"): (None, "unknown"),
        ("???", "x"): (None, "unknown"),
    }
    result_df = resolve_manufacturer_aliases(
        make_df(spark, "mfg string, part_id string", [*cases, ("N/A", "b")]),
        make_df(spark, "manufacturers", [(name,) for name in registered]),
        make_df(
            spark,
            "product_model string, supplier string, loaded_at timestamp_ntz",
            [
                (*part_supplier, NOON)
                for part_supplier in [*suppliers.items(), ("d", None)]
            ],
        ),
    )
    expected = [(spelling, *outcome) for (spelling, _), outcome in cases.items()]
    assert_same_rows(result_df.select("spelling", "manufacturer", "method"), expected)


def test_aliases_resolve_to_manufacturer_of_held_out_parts(spark, data_dir):
    tables = Tables(spark, data_dir)
    offers = clean_offers(tables.read("offers"))
    catalog = tables.read("catalog_rows")
    is_held_out = F.crc32("product_model") % 2 == 0
    aliases = resolve_manufacturer_aliases(
        offers, tables.read("manufacturers"), catalog.filter(~is_held_out)
    ).filter("method <> 'exact' AND spelling <> matched_name")
    evaluation_df = offers.join(aliases, F.expr("mfg = spelling")).join(
        get_latest_suppliers(catalog.filter(is_held_out)), "part_id"
    )
    count, accuracy = evaluation_df.selectExpr(
        "count(*)", "avg(int(matched_name = supplier))"
    ).first()
    assert count > 100 and accuracy > 0.95


def test_each_phantom_stock_signal(spark):
    earlier = {"Honest": "410", "Frozen": "333", "Copy 1": "9", "Giant": "9"}
    latest = {"Honest": "395", "Frozen": "333", "Giant": "9,000,000", "Vague": "5K"}
    latest |= {f"Copy {number}": "517" for number in range(1, 5)}
    rows = [
        ("a", row_no, quantity, "M", company, "X", at(capture_no))
        for capture_no, quantities in enumerate([earlier, earlier, earlier, latest])
        for row_no, (company, quantity) in enumerate(quantities.items(), 4)
    ]
    result_df = flag_phantom_stock(
        make_df(spark, "offers", rows * 2), make_df(spark, "catalog_rows", [])
    )
    assert_same_rows(
        result_df.select("company", "reasons", "flagged"),
        [
            ("Honest", "", False),
            ("Vague", "vague_quantity", False),
            ("Frozen", "never_changes", True),
            ("Giant", "outsized_lot", True),
            *((f"Copy {number}", "copied_lot", True) for number in range(1, 5)),
        ],
    )


def test_every_current_offer_gets_one_phantom_score(spark, data_dir):
    result_df = market.flag_phantom_stock(spark, data_dir).filter(
        "phantom_score BETWEEN 0 AND 1"
    )
    with connect_duckdb(data_dir) as connection:
        offers = connection.sql(
            f"WITH {OFFERS} SELECT part_id, row_no FROM current_offers"
        )
        assert_same_rows(result_df.select("part_id", "row_no"), offers.fetchall())


def test_recommendations_match_reference_and_beat_popularity_baseline(spark, data_root):
    tables = Tables(spark, str(data_root / "sf0.1"))
    ratings_df = compute_ratings(tables.read("demand"), TODAY)
    stock_df = stock_lists(current_offers(tables.read("offers")))
    is_held_out = F.xxhash64("company", "part_id") % 5 == 0
    train_df = stock_df.filter(~is_held_out)
    held_out = set(stock_df.filter(is_held_out).collect())
    result_df = recommend_parts(train_df, ratings_df).select(
        "company", "part_id", "place", "score", "basis"
    )
    actual = result_df.collect()

    hot_ratings = dict(ratings_df.filter(is_hot()).collect())
    stock = defaultdict(set)
    groups = defaultdict(list)
    scores = defaultdict(Counter)
    for company, part in train_df.collect():
        stock[company] |= {part} & hot_ratings.keys()
    for member in peer_groups(train_df).collect():
        groups[member.group_id].append(member.company)
    for members in groups.values():
        part_counts = Counter(part for member in members for part in stock[member])
        for member in members:
            for part in part_counts.keys() - stock[member]:
                share = part_counts[part] / (len(members) + SMOOTHING)
                scores[member][part] = max(scores[member][part], share)
    expected = [
        (company, part, rank, part_scores[part])
        for company, part_scores in scores.items()
        for rank, part in enumerate(
            sorted(part_scores, key=lambda p: (-part_scores[p], -hot_ratings[p], p))[
                :5
            ],
            1,
        )
    ]
    assert_same_rows(
        [row[:4] for row in actual if row.basis == "similar_list"], expected
    )

    companies_by_part = defaultdict(set)
    for company, part in train_df.collect():
        companies_by_part[part].add(company)
    eligible_companies = set()
    for companies in companies_by_part.values():
        candidate_parts = set().union(*(stock[company] for company in companies))
        eligible_companies |= {
            company for company in companies if candidate_parts > stock[company]
        }
    assert eligible_companies <= {row.company for row in actual}

    fallback_scores = defaultdict(Counter)
    for companies in companies_by_part.values():
        fallback_companies = [
            company for company in companies if len(scores[company]) < 5
        ]
        part_counts = Counter(
            part
            for company in companies
            for part in stock[company]
            if fallback_companies
        )
        for company in fallback_companies:
            for part in part_counts.keys() - stock[company] - scores[company].keys():
                share = part_counts[part] / (len(companies) + SMOOTHING)
                fallback_scores[company][part] = max(
                    fallback_scores[company][part], share
                )
    expected = []
    for company, part_scores in fallback_scores.items():
        ranks = range(len(scores[company]) + 1, 6)
        ranked_parts = sorted(part_scores, key=lambda p: (-hot_ratings[p], p))
        expected += [
            (company, part, rank, part_scores[part])
            for rank, part in zip(ranks, ranked_parts)
        ]
    assert_same_rows(
        [row[:4] for row in actual if row.basis == "shared_part"], expected
    )

    popular_parts = Counter(
        part for parts in stock.values() for part in parts
    ).most_common()
    popularity_baseline = {
        (company, part)
        for company, parts in stock.items()
        for part in [part for part, _ in popular_parts if part not in parts][:5]
    }
    assert len(held_out & {row[:2] for row in actual}) > 2 * len(
        held_out & popularity_baseline
    )


def test_small_broker_gets_recommendations_from_large_broker_via_shared_part(spark):
    stock = [("Large", f"p{number:04}") for number in range(2000)] + [
        ("Small", "p0000"),
        ("Lone", "q"),
    ]
    ratings = [(part, 2.0 + number) for number, (_, part) in enumerate(stock[:2000])]
    result_df = recommend_parts(
        make_df(spark, "company string, part_id string", stock),
        make_df(spark, "part_id string, rating double", ratings),
    )
    assert_same_rows(
        result_df.select("company", "part_id", "place"),
        [("Small", f"p{2000 - rank}", rank) for rank in range(1, 6)],
    )


def test_recommends_next_best_parts_when_top_rated_are_already_stocked(spark):
    parts = [f"p{number:04}" for number in range(2000)]
    stock = [("Large", part) for part in parts] + [
        ("Small", part) for part in parts[-25:]
    ]
    result_df = recommend_parts(
        make_df(spark, "company string, part_id string", stock),
        make_df(
            spark,
            "part_id string, rating double",
            [(p, 2.0 + n) for n, p in enumerate(parts)],
        ),
    )
    assert_same_rows(
        result_df.select("company", "part_id", "place", "peers", "basis"),
        [("Small", parts[-25 - rank], rank, 1, "shared_part") for rank in range(1, 6)],
    )


def test_candidate_count_is_bounded_for_small_brokers(spark, monkeypatch):
    candidate_counts = []
    original_best = recommendations._best

    def best_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.filter("company <> 'Large'").count())
        return original_best(candidates_df, *args)

    monkeypatch.setattr(recommendations, "_best", best_spy)
    parts = [f"p{number:03}" for number in range(200)]
    small_broker_stock = [(f"Small {part}", part) for part in parts[:100]]
    result_df = recommend_parts(
        make_df(
            spark,
            "company string, part_id string",
            small_broker_stock + [("Large", p) for p in parts],
        ),
        make_df(
            spark,
            "part_id string, rating double",
            [(p, 2.0 + n) for n, p in enumerate(parts)],
        ),
    )
    assert_same_rows(
        result_df.select("company", "part_id", "place"),
        [
            (company, parts[-rank], rank)
            for company, _ in small_broker_stock
            for rank in range(1, 6)
        ],
    )
    assert sum(candidate_counts) < 8 * len(small_broker_stock)
