"""Small input tables covering the edge cases that the jobs must handle.

All data is synthetic, including the malformed lines. The logs are skewed: one search and one hotel
each account for a third of the rows. Ids need 64 bits, and any optional value may be null, NaN or
infinite.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from searchrank.schema import (
    COMPETITOR_COLUMNS,
    DOUBLE,
    FEATURE_COLUMNS,
    SEARCH_LOG_SCHEMA,
)
from tests.support import write_table

LARGE_INT = 2**40
HOT_SEARCH = LARGE_INT + 27
HOT_HOTEL = LARGE_INT + 1
INF, NAN = math.inf, math.nan

_REQUIRED_COLUMNS = (
    "row_id",
    "srch_id",
    "prop_id",
    "position",
    "click_bool",
    "booking_bool",
)


def _make_log_row(rng: random.Random, row_id: int, hotels: int) -> dict:
    stars = rng.randint(0, 5)
    price = round(rng.lognormvariate(4.8, 0.7), 2)
    clicked = rng.random() < 0.05 + 0.07 * stars
    row = {
        "row_id": row_id,
        "srch_id": (
            HOT_SEARCH if rng.random() < 1 / 3 else LARGE_INT + 3 * rng.randrange(110)
        ),
        "date_time": datetime(2024, 1, 1)
        + timedelta(rng.randrange(366), rng.choice([0, 86_399])),
        "site_id": rng.randint(1, 4),
        "visitor_location_country_id": rng.randint(1, 3),
        "visitor_hist_starrating": rng.choice(
            [None, 1.0, 5.0, round(rng.uniform(1, 5), 2)]
        ),
        "visitor_hist_adr_usd": rng.choice(
            [None, 0.0, -3.0, 10.0, round(rng.uniform(20, 400), 2)]
        ),
        "prop_country_id": rng.randint(1, 3),
        "prop_id": HOT_HOTEL if rng.random() < 1 / 3 else rng.randrange(-5, hotels),
        "prop_starrating": stars,
        "prop_review_score": rng.randint(0, 10) / 2,
        "prop_brand_bool": 1,
        "prop_location_score1": round(rng.uniform(0, 7), 2),
        "prop_location_score2": rng.choice([None, rng.random()]),
        "prop_log_historical_price": rng.choice([0.0, -0.0, round(math.log(price), 2)]),
        "position": rng.choice([-1, 0, 1, 1, 2, 3, 5, 6, 10, 11, 400]),
        "price_usd": rng.choice(
            [price] * 30 + [0.0, -1.0, 50.0, 100.0, 500.0, 5e4, 50_000.01]
        ),
        "promotion_flag": rng.randint(0, 1),
        "srch_destination_id": rng.randrange(30_000),
        "srch_length_of_stay": rng.randint(1, 9),
        "srch_booking_window": rng.randrange(400),
        "srch_adults_count": rng.randint(1, 4),
        "srch_children_count": rng.randint(0, 3),
        "srch_room_count": rng.randint(1, 3),
        "srch_saturday_night_bool": rng.randint(0, 1),
        "srch_query_affinity_score": rng.choice([None, None, rng.uniform(-90, -5)]),
        "orig_destination_distance": rng.choice([None, 1e-7, rng.uniform(0, 12_000)]),
        "random_bool": rng.randint(0, 1),
        **{
            name: rng.choice([None] * 9 + [-1.0, 0.0, 1.0])
            for name in COMPETITOR_COLUMNS
        },
        "click_bool": int(clicked),
        "gross_bookings_usd": price if clicked else None,
        "booking_bool": int(rng.random() < (0.5 if clicked else 0.01)),
    }
    for field in SEARCH_LOG_SCHEMA:
        if field.name not in _REQUIRED_COLUMNS and rng.random() < 0.04:
            is_double = field.dataType == DOUBLE
            row[field.name] = rng.choice([None, NAN, INF, -INF]) if is_double else None
    if row["price_usd"] == 50_000.01:
        row |= {"srch_booking_window": 2**31 - 1, "srch_children_count": 99}
    comp7_inv = 0.1 if row["comp6_inv"] is not None else rng.random()
    return row | {"comp7_inv": comp7_inv, "comp8_inv": None}


def format_csv_line(row: dict, null_value: str = "NULL") -> str:
    values = (row.get(name) for name in SEARCH_LOG_SCHEMA.names[1:])
    return ",".join(null_value if value is None else str(value) for value in values)


def _make_log_lines(rng: random.Random, existing_rows: list[dict]) -> list[str]:
    rows = [_make_log_row(rng, 0, hotels=90) for _ in range(150)] + rng.sample(
        existing_rows, 30
    )
    null_values = ["NULL", "", "nan"]
    line_endings = ["", "\r"]
    lines = [
        format_csv_line(row, rng.choice(null_values)) + rng.choice(line_endings)
        for row in rows
    ]
    edge_case_values = {
        "srch_id": [
            "",
            "1.0",
            "9223372036854775808",
            "9223372036854775807",
            "007",
            "Srch_id",
        ],
        "date_time": [
            "2025-02-29 10:00:00",
            "2024-02-29 23:59:59",
            "2025-01-01 24:00:00",
            "2025-1-1",
        ],
        "prop_starrating": [
            "2147483648",
            "-2147483648",
            "+3",
            " 3",
            "３",
            "inf",
            "null",
        ],
        "price_usd": [
            "1e999",
            "1E+3",
            ".5",
            "5.",
            "1,5",
            "Infinity",
            "NaN",
            "1d",
            "12\n",
            '"12"',
        ],
        "booking_bool": ["nan", "1\r\r", "yes"],
    }
    lines += [
        format_csv_line(rows[0] | {name: value})
        for name, values in edge_case_values.items()
        for value in values
    ]
    header = ",".join(SEARCH_LOG_SCHEMA.names[1:])
    return lines + [
        header,
        "srch_id",
        "",
        "\r",
        " ",
        lines[0][:40],
        lines[1] * 200,
        lines[2],
    ]


def _make_ranking_lines(rng: random.Random) -> list[str]:
    def make_line(search_id: int) -> str:
        features = {
            index: rng.choice([0, 1, 2, rng.random(), -1e-5]) for index in range(1, 26)
        }
        label = rng.choice([0, 0, 0, 1, 5] if features[20] < 1 else [0, 1, 5, 10])
        pairs = (f"{index}:{value}" for index, value in features.items() if value)
        return rng.choice([" ", " \t "]).join([str(label), f"qid:{search_id}", *pairs])

    lines = []
    for search_id in rng.sample(range(LARGE_INT, LARGE_INT + 90), 90):
        lines += [make_line(search_id) for _ in range(rng.choice([1, 4, 7, 12]))]
        lines += [
            make_line(HOT_SEARCH) for _ in range(90 if search_id % 30 == 0 else 0)
        ]
    edge_case_lines = [
        *(
            "",
            " \t\r",
            "# only a comment",
            "5 qid:7",
            "05 qid:007 001:1E+3 25:-0 # é",
            lines[3],
        ),
        *(
            "1",
            "qid:1 1:1",
            "100 qid:1",
            "-1 qid:1",
            "1 QID:1",
            "1 qid:",
            "1 qid:" + "1" * 19,
        ),
        *(
            "1 qid:1 0:1",
            "1 qid:1 26:1",
            "1 qid:1 2:1 1:1",
            "1 qid:1 2:1 2:1",
            "1 qid:1 1:nan",
        ),
        *(
            "1 qid:1 1:1e999",
            "1 qid:1 1:",
            "1 qid:1 1:1:1",
            "1 qid:1" + " 1:1" * 10_000,
        ),
    ]
    for line in edge_case_lines:
        lines.insert(rng.randrange(len(lines)), line)
    return lines


def _make_score_lines(rng: random.Random, count: int) -> list[str]:
    edge_case_lines = ["", "# note", " 0.5 \r", "1e-3 # note", "-0.000000", "0"]
    edge_case_lines += ["inf", "-inf", "nan", "***", "1e999"]
    return [
        rng.choice([f"{rng.random():.1f}"] * 3 + [rng.choice(edge_case_lines)])
        for _ in range(count)
    ]


def _make_trial_scores(rng: random.Random, log_rows: list[dict]) -> list[dict]:
    edge_case_values = [None, NAN, INF, 0.0, -0.0, 1.0]
    scores = [
        row
        | {"trial": trial, "prediction": rng.choice([*edge_case_values, rng.random()])}
        for trial, size in (("linear", 500), ("Linear", 40), ("forêt", 200))
        for row in rng.choices(log_rows, k=size)
    ]
    return scores + [
        {"trial": "unknown search", "srch_id": 1, "prop_id": 1, "prediction": 1.0},
        {
            "trial": "unknown hotel",
            "srch_id": HOT_SEARCH,
            "prop_id": 999,
            "prediction": 1.0,
        },
    ]


def _make_ranker_nodes(rng: random.Random, trees: int) -> list[dict]:
    node_ids = iter(rng.sample(range(LARGE_INT, LARGE_INT + 5000), 5000))
    nodes = []

    def build_subtree(tree_no: int, depth: int) -> int:
        node_id = next(node_ids)
        node = {"node_id": node_id, "tree_no": tree_no, "is_leaf": depth == 0}
        if depth == 0:
            node |= {
                "feature_index": 0,
                "threshold": 0.0,
                "left_id": node_id,
                "right_id": node_id,
            }
            node |= {"leaf_value": rng.randint(-8, 8) / 16, "gain": 0.0}
        else:
            node |= {
                "feature_index": rng.choice([4, 7, 11, 13, 20, 22, 25]),
                "leaf_value": 0.0,
            }
            node |= {
                "threshold": rng.choice([0.0, 0.5, 1.0]),
                "gain": float(rng.randrange(9)),
            }
            node["left_id"] = build_subtree(tree_no, rng.randrange(depth))
            node["right_id"] = build_subtree(tree_no, depth - 1)
        nodes.append(node)
        return node_id

    for tree_no in range(1, trees + 1):
        build_subtree(tree_no, depth=tree_no % 5)
    return nodes


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)

    def number_lines_with_gaps(lines: list[str]) -> list[dict]:
        file_names = ["a.csv", "A.csv", "ü.csv"]
        return [
            {
                "line_no": LARGE_INT + 5 * i,
                "file_name": file_names[i // 80 % 3],
                "line_text": line,
            }
            for i, line in enumerate(lines)
        ]

    log_rows = [_make_log_row(rng, LARGE_INT + 7 * i, hotels=60) for i in range(900)]
    tables = {
        "search_log": log_rows
        + [row | {"row_id": row["row_id"] + 1} for row in log_rows[:20]],
        "scoring_log": [_make_log_row(rng, 3 * i - 50, hotels=70) for i in range(400)],
        "log_lines": number_lines_with_gaps(_make_log_lines(rng, log_rows)),
        "ranking_lines": number_lines_with_gaps(_make_ranking_lines(rng)),
        "score_lines": number_lines_with_gaps(_make_score_lines(rng, 400)),
        "trial_scores": _make_trial_scores(rng, log_rows),
        "ranker_nodes": _make_ranker_nodes(rng, trees=36),
        "feature_names": [
            {"feature_index": i, "feature_name": name}
            for i, name in enumerate(FEATURE_COLUMNS, 1)
        ],
    }
    for name, records in tables.items():
        write_table(data_dir, name, rng.sample(records, len(records)))
